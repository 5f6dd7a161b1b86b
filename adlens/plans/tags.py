"""Tagging jobs: user keys, event tags and user profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import tags as T
from adlens.functions.ids import all_user_ids as all_ids_expr
from adlens.functions.ids import has_device_id
from adlens.operators import tagging as G
from adlens.operators.geo import with_cell_business
from adlens.operators.profiles import lookalike_scores
from adlens.plans.apps import tagging_dictionary
from adlens.plans.sqltext import (
    all_ids_sql,
    app_dictionary_sql,
    blank,
    event_tags_sql,
    has_id_sql,
    primary_id_sql,
    stop_words_sql,
    utf16_len,
)
from adlens.sources import sinks
from adlens.sources.tables import read_ad_log, read_table

# The segment of the audience job: Android on Wi-Fi.
ANDROID_ON_WIFI = ["D00010001", "D00020001"]


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_ad_log(spark, tables_dir),
        tagging_dictionary(spark, tables_dir),
        read_table(spark, tables_dir, "stop_words"),
    )


def primary_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary user key of each row that carries a device ID."""
    return G.keyed_events(read_ad_log(spark, tables_dir)).select("sessionid", "user_id")


def all_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All prefixed device IDs of each row that carries one."""
    return read_ad_log(spark, tables_dir).where(has_device_id()).select("sessionid", all_ids_expr().alias("user_ids"))


def event_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weighted tag of every row from the standard rules."""
    events, dictionary, stops = _inputs(spark, tables_dir)
    return G.event_tag_rows(events, dictionary, stops)


def keyword_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword tags of each row, stop words removed."""
    return G.keyword_tag_rows(read_ad_log(spark, tables_dir), read_table(spark, tables_dir, "stop_words"))


def user_profiles_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed tags per primary user key (delivered as one text line per user)."""
    return G.user_profiles(*_inputs(spark, tables_dir))


def run_user_profiles_text(spark: SparkSession, tables_dir: str, output: str) -> None:
    sinks.write_text_lines(G.profile_text_lines(user_profiles_text(spark, tables_dir)), output)


def app_tags_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compact app tag of each row."""
    ev = G.with_dictionary_name(read_ad_log(spark, tables_dir), tagging_dictionary(spark, tables_dir))
    return G.single_rule_rows(ev, T.tags_app_compact())


def device_tags_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled, weighted system, network and carrier tags of each row."""
    return G.single_rule_rows(read_ad_log(spark, tables_dir), T.tags_device_weighted())


def location_tags_independent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province and city tags, each guarded by its own column."""
    return G.single_rule_rows(read_ad_log(spark, tables_dir), T.tags_location_independent())


def top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent usable keywords."""
    return G.top_keywords(read_ad_log(spark, tables_dir), read_table(spark, tables_dir, "stop_words"), 100)


def hour_of_day_rule() -> Column:
    """An example user-supplied tag rule: ``H`` plus the request hour
    (``H08``) when the request time is a valid timestamp."""
    hour = F.hour(F.try_to_timestamp(F.col("requestdate"), F.lit("yyyy-MM-dd HH:mm:ss")))
    return T.tag_if(hour.isNotNull(), F.format_string("H%02d", hour))


def custom_tag_rule_profiles(spark: SparkSession, tables_dir: str, rules: list[Column] | None = None) -> DataFrame:
    """User profiles with tags from caller-supplied rules added to the
    standard ones (by default the hour-of-day rule)."""
    extra = rules if rules is not None else [hour_of_day_rule()]
    return G.user_profiles(*_inputs(spark, tables_dir), extra_rules=extra)


def audience_by_tags(spark: SparkSession, tables_dir: str, segment: list[str] | None = None) -> DataFrame:
    """Users whose profile holds every tag of the segment."""
    return G.audience(user_profiles_text(spark, tables_dir), segment or ANDROID_ON_WIFI)


def tag_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and total weight per tag."""
    return G.tag_reach(user_profiles_text(spark, tables_dir))


def top_tags_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's five heaviest tags."""
    return G.top_tags_per_user(user_profiles_text(spark, tables_dir), 5)


def lookalike_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users scored by likeness to those who clicked the most clicked advertiser's ads."""
    return lookalike_scores(user_profiles_text(spark, tables_dir), G.top_advertiser_clickers(read_ad_log(spark, tables_dir)))


PRIMARY_USER_IDS_SQL = f"SELECT sessionid, {primary_id_sql()} AS user_id FROM ad_log WHERE {has_id_sql()}"
ALL_USER_IDS_SQL = f"SELECT sessionid, {all_ids_sql()} AS user_ids FROM ad_log WHERE {has_id_sql()}"
EVENT_TAGS_SQL = f"SELECT k AS sessionid, tag, weight FROM ({event_tags_sql()})"
USER_PROFILES_SQL = f"""
WITH keyed AS (SELECT *, {primary_id_sql()} AS user_id FROM ad_log WHERE {has_id_sql()})
SELECT k AS user_id, tag, CAST(sum(weight) AS BIGINT) AS weight
FROM ({event_tags_sql(key='user_id', where='user_id IS NOT NULL', source='keyed')}) GROUP BY 1, 2
"""
LOOKALIKE_AUDIENCE_SQL = f"""
WITH clicks AS (
  SELECT advertisersid, {primary_id_sql()} AS user_id FROM ad_log
  WHERE requestmode = 3 AND iseffective = 1 AND advertisersid IS NOT NULL
),
best AS (SELECT advertisersid FROM clicks GROUP BY 1 ORDER BY count(*) DESC, advertisersid LIMIT 1),
seeds AS (SELECT DISTINCT user_id FROM clicks JOIN best USING (advertisersid) WHERE user_id IS NOT NULL),
unit AS (SELECT user_id, tag, weight / sqrt(sum(weight * weight) OVER (PARTITION BY user_id)) AS w FROM ({USER_PROFILES_SQL})),
centre AS (SELECT tag, sum(w) AS c FROM unit JOIN seeds USING (user_id) GROUP BY tag)
SELECT user_id, coalesce(sum(w * c), 0) / (SELECT sqrt(sum(c * c)) FROM centre) AS score
FROM unit LEFT JOIN centre USING (tag)
WHERE user_id NOT IN (SELECT user_id FROM seeds) AND EXISTS (SELECT 1 FROM seeds) GROUP BY user_id
"""
KEYWORD_TAGS_SQL = f"""
SELECT sessionid, 'K' || w AS tag, CAST(1 AS BIGINT) AS weight FROM (
  SELECT sessionid, unnest(string_split(keywords, '|')) AS w FROM ad_log WHERE keywords IS NOT NULL
) WHERE {utf16_len('w')} BETWEEN 3 AND 8 AND w NOT IN ({stop_words_sql()})
"""
TOP_KEYWORDS_SQL = f"""
WITH c AS (
  SELECT w AS word, CAST(count(*) AS BIGINT) AS occurrences FROM (
    SELECT unnest(string_split(keywords, '|')) AS w FROM ad_log WHERE keywords IS NOT NULL
  ) WHERE {utf16_len('w')} BETWEEN 3 AND 8 AND w NOT IN ({stop_words_sql()}) GROUP BY w
)
SELECT word, occurrences, CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank
FROM c QUALIFY rank <= 100
"""
APP_TAGS_COMPACT_SQL = f"""
WITH d AS ({app_dictionary_sql(5)})
SELECT sessionid,
  'APP' || CASE WHEN {blank('e.appname')} AND NOT {blank('e.appid')} THEN coalesce(d.appname, '未知')
                ELSE coalesce(e.appname, '') END AS tag,
  CAST(1 AS BIGINT) AS weight
FROM ad_log e LEFT JOIN d ON e.appid = d.appid
"""
DEVICE_TAGS_WEIGHTED_SQL = """
SELECT sessionid, t.tag, CAST(t.weight AS BIGINT) AS weight FROM (
  SELECT sessionid, unnest([
    CASE client WHEN 1 THEN {'tag': 'Android D00010001', 'weight': 1} WHEN 2 THEN {'tag': 'IOS D00010002', 'weight': 2}
      WHEN 3 THEN {'tag': 'WinPhone D00010003', 'weight': 3} ELSE {'tag': '其他 D00010004', 'weight': 4} END,
    CASE networkmannername WHEN 'Wifi' THEN {'tag': 'WIFI D00020001', 'weight': 1} WHEN '4G' THEN {'tag': '4G D00020002', 'weight': 2}
      WHEN '3G' THEN {'tag': '3G D00020003', 'weight': 3} WHEN '2G' THEN {'tag': '2G D00020004', 'weight': 4}
      ELSE {'tag': '其他 D00020005', 'weight': 4} END,
    CASE ispname WHEN '移动' THEN {'tag': '移 动 D00030001', 'weight': 1} WHEN '联通' THEN {'tag': '联 通 D00030002', 'weight': 1}
      WHEN '电信' THEN {'tag': '电 信 D00030003', 'weight': 1} ELSE {'tag': '其他 D00030004', 'weight': 1} END
  ]) AS t FROM ad_log
)
"""
LOCATION_TAGS_INDEPENDENT_SQL = f"""
SELECT sessionid, 'ZP' || provincename AS tag, CAST(1 AS BIGINT) AS weight FROM ad_log WHERE NOT {blank('provincename')}
UNION ALL
SELECT sessionid, 'ZC' || cityname, CAST(1 AS BIGINT) FROM ad_log WHERE NOT {blank('cityname')}
"""
AUDIENCE_BY_TAGS_SQL = f"""
SELECT user_id FROM ({USER_PROFILES_SQL}) WHERE tag IN ('D00010001', 'D00020001') AND weight > 0
GROUP BY user_id HAVING count(DISTINCT tag) = 2
"""
TAG_REACH_SQL = f"""
SELECT tag, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(sum(weight) AS BIGINT) AS weight
FROM ({USER_PROFILES_SQL}) GROUP BY tag
"""
TOP_TAGS_PER_USER_SQL = f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, tag, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, tag) AS rank FROM ({USER_PROFILES_SQL})
) WHERE rank <= 5
"""
CUSTOM_TAG_RULE_PROFILES_SQL = f"""
WITH keyed AS (SELECT *, {primary_id_sql()} AS user_id FROM ad_log WHERE {has_id_sql()}),
std AS ({event_tags_sql(key='user_id', where='user_id IS NOT NULL', source='keyed')}),
hours AS (
  SELECT user_id AS k, 'H' || lpad(CAST(hour(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S')) AS VARCHAR), 2, '0') AS tag,
         CAST(1 AS BIGINT) AS weight
  FROM keyed WHERE user_id IS NOT NULL AND try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT k AS user_id, tag, CAST(sum(weight) AS BIGINT) AS weight
FROM (SELECT * FROM std UNION ALL SELECT * FROM hours) GROUP BY 1, 2
"""


def user_profiles_with_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User profiles with one more rule: the business-district names of each
    in-box row's geohash cell (from ``district_dict``), as unprefixed tags."""
    events = with_cell_business(read_ad_log(spark, tables_dir), read_table(spark, tables_dir, "district_dict"))
    return G.user_profiles(events, tagging_dictionary(spark, tables_dir), read_table(spark, tables_dir, "stop_words"),
                           extra_rules=[T.tags_business("cell_business")])


def _districts_sql() -> str:
    from adlens.plans.geo import GEOHASH_SQL, IN_BOX_SQL

    return f"""
WITH keyed AS (
  SELECT e.*, {primary_id_sql()} AS user_id, d.business AS cell_business
  FROM ad_log e LEFT JOIN district_dict d ON d.geohash = (CASE WHEN {IN_BOX_SQL} THEN {GEOHASH_SQL} END)
  WHERE {has_id_sql()}
),
std AS ({event_tags_sql(key='user_id', where='user_id IS NOT NULL', source='keyed')}),
dt AS (
  SELECT user_id AS k, unnest(string_split(regexp_replace(cell_business, ';+$', ''), ';')) AS tag, CAST(1 AS BIGINT) AS weight
  FROM keyed
  WHERE user_id IS NOT NULL AND NOT {blank('cell_business')} AND regexp_replace(cell_business, ';+$', '') <> ''
)
SELECT k AS user_id, tag, CAST(sum(weight) AS BIGINT) AS weight FROM (SELECT * FROM std UNION ALL SELECT * FROM dt) GROUP BY 1, 2
"""


USER_PROFILES_WITH_DISTRICTS_SQL = _districts_sql()
