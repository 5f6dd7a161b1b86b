"""Ingest job: raw ad-log lines to the typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.reports import funnel_by_day, request_day
from adlens.plans.reports import funnel_by_day_sql
from adlens.session import work_folder
from adlens.sources.ingest import dropped_lines, ingest_to_parquet, parse_ad_log_lines
from adlens.sources.ingest import ingest_audit as audit
from adlens.sources.log_store import add_delivery, read_log, read_report_days, replace_report_days
from adlens.sources.sinks import write_report_table
from adlens.sources.tables import read_ad_log, read_table


def ingest_ad_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed 85-column ad log parsed from the raw line table."""
    return parse_ad_log_lines(read_table(spark, tables_dir, "ad_log_lines"))


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty and unreadable fields per ad-log column of the raw lines."""
    return audit(read_table(spark, tables_dir, "ad_log_lines"))


def run_ingest_audit(spark: SparkSession, tables_dir: str, reports_root: str) -> int:
    """Store the audit as a report table; returns the number of dropped lines."""
    write_report_table(ingest_audit(spark, tables_dir), reports_root, "rpt_ingest_audit")
    return dropped_lines(read_table(spark, tables_dir, "ad_log_lines"))


def run_ingest(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Raw log text files (plain or bzip2) to Parquet; fails if the output exists."""
    ingest_to_parquet(spark, input_path, output_path)


def run_load_delivery(rows: DataFrame, name: str, log_root: str, report_root: str) -> None:
    """Append typed rows to the stored log as delivery ``name`` and correct the stored daily funnel for the days
    they fall on, late ones included. Loading a delivery again, or after a run cut short, gives the same log and report."""
    days = add_delivery(rows.withColumn("day", request_day()), log_root, name)
    if days:
        replace_report_days(funnel_by_day(read_log(rows.sparkSession, log_root, days)), report_root)


def run_load_lines(lines: DataFrame, name: str, log_root: str, report_root: str) -> int:
    """Load a delivery of raw log lines; returns how many of them were dropped."""
    run_load_delivery(parse_ad_log_lines(lines, plain=True), name, log_root, report_root)
    return dropped_lines(lines)


def load_log_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily funnel report after a further delivery of raw lines joined the log."""
    root, log = work_folder(spark, "log-store"), read_ad_log(spark, tables_dir)
    run_load_delivery(log, "so-far", f"{root}/log", f"{root}/report")
    run_load_lines(read_table(spark, tables_dir, "ad_log_lines"), "lines", f"{root}/log", f"{root}/report")
    return read_report_days(spark, f"{root}/report", funnel_by_day(log).schema)


# A plainly written double, spaces around it aside.
_PLAIN_DOUBLE_SQL = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?|[+-]?(NaN|Infinity)"


def _ingest_sql(plain: bool = False) -> str:
    """Reference SQL for the typed table parsed from ``ad_log_lines``."""
    from adlens.sources.schema import AD_LOG_COLUMNS

    def field(i: int, kind: str) -> str:
        f = f"f[{i + 1}]"
        if kind == "string":
            return f
        if kind == "int":
            return f"coalesce(CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS INTEGER) END, 0)"
        # Java-style doubles: surrounding control characters and spaces are
        # ignored and a trailing d or f type letter is allowed.
        t = f"regexp_replace({f}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
        t = f"regexp_replace({t}, '^([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)[dDfF]$', '\\1')"
        readable = f"regexp_full_match(trim({f}), '{_PLAIN_DOUBLE_SQL}')" if plain else "true"
        return f"coalesce(CASE WHEN {readable} THEN TRY_CAST({t} AS DOUBLE) END, 0.0)"

    cols = ",\n  ".join(f"{field(i, kind)} AS {name}" for i, (name, kind) in enumerate(AD_LOG_COLUMNS))
    return f"""
SELECT
  {cols}
FROM (SELECT string_split(l, ',') AS f, length(l) AS n FROM (SELECT regexp_replace(line, '\\r$', '') AS l FROM ad_log_lines))
WHERE len(f) >= 85 AND n >= 85
"""


INGEST_AD_LOG_LINES_SQL = _ingest_sql()
LOAD_LOG_DELIVERY_SQL = funnel_by_day_sql(f"(SELECT * FROM ad_log UNION ALL BY NAME ({_ingest_sql(plain=True)}))")


def _audit_sql() -> str:
    """Reference SQL for the field audit of ``ad_log_lines``."""
    from adlens.sources.schema import AD_LOG_COLUMNS

    names = ", ".join(f"'{name}'" for name, _ in AD_LOG_COLUMNS)
    kinds = ", ".join(f"'{kind}'" for _, kind in AD_LOG_COLUMNS)
    return f"""
WITH l AS (SELECT regexp_replace(line, '\\r$', '') AS l FROM ad_log_lines),
f AS (SELECT string_split(l, ',') AS f FROM l WHERE len(string_split(l, ',')) >= 85 AND length(l) >= 85),
e AS (SELECT unnest(f[1:85]) AS v, unnest([{names}]) AS column_name, unnest([{kinds}]) AS kind FROM f)
SELECT column_name, count(*) FILTER (WHERE v = '') AS empty,
  count(*) FILTER (WHERE v <> '' AND (
    kind = 'int' AND NOT (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL)
    OR kind = 'double' AND NOT regexp_full_match(trim(v), '{_PLAIN_DOUBLE_SQL}'))) AS unreadable
FROM e GROUP BY column_name
"""


INGEST_AUDIT_SQL = _audit_sql()
