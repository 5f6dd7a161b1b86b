"""App-dictionary jobs: parse, publish and resolve app names in reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import reports as R
from adlens.operators.joins import upsert_lookup
from adlens.sources import sinks
from adlens.sources.dictionaries import (
    REPORT_MIN_FIELDS,
    TAGGING_MIN_FIELDS,
    app_dictionary as parse_app_dictionary,
    stop_word_set as distinct_stop_words,
)
from adlens.sources.tables import read_ad_log, read_table
from adlens.plans.sqltext import EXCLUSIVE_MEASURES, STANDARD_MEASURES, app_dictionary_sql, blank


def report_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app dictionary as reports parse it (lines of 6+ fields)."""
    return parse_app_dictionary(read_table(spark, tables_dir, "app_dir_lines"), REPORT_MIN_FIELDS)


def tagging_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app dictionary as tagging and publishing parse it (5+ fields)."""
    return parse_app_dictionary(read_table(spark, tables_dir, "app_dir_lines"), TAGGING_MIN_FIELDS)


def app_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique (appid, appname) pairs for reports (lines of 6+ fields)."""
    return report_dictionary(spark, tables_dir)


def app_dictionary_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique (appid, appname) pairs for tagging and publishing (5+ fields)."""
    return tagging_dictionary(spark, tables_dir)


def stop_word_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct stop words, verbatim."""
    return distinct_stop_words(read_table(spark, tables_dir, "stop_words"))


def publish_app_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published lookup after upserting the parsed dictionary file."""
    return upsert_lookup(read_table(spark, tables_dir, "app_lookup").select("appid", "appname"),
                         tagging_dictionary(spark, tables_dir), "appid")


def run_publish_app_dictionary(spark: SparkSession, tables_dir: str, lookup_root: str) -> int:
    """Upsert the parsed dictionary into the versioned lookup at ``lookup_root``
    (created from the stored lookup table when absent); returns the version."""
    if sinks.latest_version(spark, lookup_root) is None:
        sinks.write_new_version(read_table(spark, tables_dir, "app_lookup").select("appid", "appname"), lookup_root)
    return sinks.publish_lookup(spark, lookup_root, tagging_dictionary(spark, tables_dir), "appid")


def funnel_by_app_resolved_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive-rule funnel per app, blank names resolved through the file
    dictionary, misses under ``unknown``."""
    return R.funnel_by_app_resolved(read_ad_log(spark, tables_dir), report_dictionary(spark, tables_dir), "unknown")


def funnel_by_app_lookup_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive-rule funnel per app, blank names resolved through the
    published lookup table, misses under NULL."""
    lookup = read_table(spark, tables_dir, "app_lookup").select("appid", "appname")
    return R.funnel_by_app_resolved(read_ad_log(spark, tables_dir), lookup, None)


def run_funnel_by_app_resolved_text(spark: SparkSession, tables_dir: str, output: str) -> None:
    sinks.write_text_lines(sinks.report_text_lines(funnel_by_app_resolved_text(spark, tables_dir), ["appname"]), output)


def run_funnel_by_app_lookup_text(spark: SparkSession, tables_dir: str, output: str) -> None:
    sinks.write_text_lines(sinks.report_text_lines(funnel_by_app_lookup_text(spark, tables_dir), ["appname"]), output)


def funnel_by_app_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct union of the per-app report and the 其他 rows renamed
    through the dictionary."""
    return R.funnel_by_app_union(read_ad_log(spark, tables_dir), report_dictionary(spark, tables_dir))


def unresolved_app_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App ids of blank-named rows the dictionary cannot resolve."""
    return R.unresolved_app_ids(read_ad_log(spark, tables_dir), report_dictionary(spark, tables_dir))


APP_DICTIONARY_SQL = app_dictionary_sql(6)
APP_DICTIONARY_TAGGING_SQL = app_dictionary_sql(5)
STOP_WORD_SET_SQL = "SELECT DISTINCT word FROM stop_words"
PUBLISH_APP_DICTIONARY_SQL = f"""
WITH u AS ({app_dictionary_sql(5)})
SELECT appid, appname FROM u
UNION ALL
SELECT appid, appname FROM app_lookup WHERE appid NOT IN (SELECT appid FROM u WHERE appid IS NOT NULL)
"""


def _resolved_funnel_sql(lookup: str, miss: str) -> str:
    return f"""
WITH d AS ({lookup}),
ev AS (
  SELECT CASE WHEN {blank('e.appname')} THEN coalesce(d.appname, {miss}) ELSE e.appname END AS appname, e.*
  EXCLUDE (appname)
  FROM ad_log e LEFT JOIN d ON e.appid = d.appid
)
SELECT appname, {EXCLUSIVE_MEASURES} FROM ev GROUP BY appname
"""


FUNNEL_BY_APP_RESOLVED_SQL = _resolved_funnel_sql(app_dictionary_sql(6), "'unknown'")
FUNNEL_BY_APP_LOOKUP_SQL = _resolved_funnel_sql("SELECT appid, appname FROM app_lookup", "NULL")
FUNNEL_BY_APP_UNION_SQL = f"""
WITH d AS ({app_dictionary_sql(6)})
SELECT appname, {STANDARD_MEASURES} FROM ad_log WHERE appname IS NOT NULL AND appname <> '其他' GROUP BY appname
UNION
SELECT d.appname, {STANDARD_MEASURES} FROM ad_log e JOIN d ON e.appid = d.appid WHERE e.appname = '其他' GROUP BY d.appname
"""
UNRESOLVED_APP_IDS_SQL = f"""
WITH d AS ({app_dictionary_sql(6)})
SELECT appid, CAST(count(*) AS BIGINT) AS events FROM ad_log e
WHERE {blank('appname')} AND NOT EXISTS (SELECT 1 FROM d WHERE d.appid = e.appid)
GROUP BY appid
"""
