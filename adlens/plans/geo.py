"""Geographic jobs: points, cells, business districts and activity maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import geo as G
from adlens.operators.joins import upsert_lookup
from adlens.sources import sinks
from adlens.plans.sqltext import JAVA_WHITESPACE_CLASS, primary_id_sql
from adlens.sources.tables import read_ad_log, read_table


def distinct_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct in-box coordinate pairs, as written."""
    return G.distinct_coordinates(read_ad_log(spark, tables_dir))


def geo_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct in-box point with its geohash cell."""
    return G.geo_cells(read_ad_log(spark, tables_dir))


def extract_business_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-district text of each stored geocoder reply."""
    return G.extract_business_districts(read_table(spark, tables_dir, "geo_replies"))


def geocoding_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log's points that the geocoder has yet to answer, with their rows."""
    return G.geocoding_worklist(read_ad_log(spark, tables_dir), read_table(spark, tables_dir, "geo_replies"))


def new_district_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log's in-box cells with their new business values (before upsert)."""
    return G.build_district_dictionary(read_ad_log(spark, tables_dir), read_table(spark, tables_dir, "geo_replies"))


def build_district_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The district dictionary after upserting the log's cells."""
    existing = read_table(spark, tables_dir, "district_dict").select("geohash", "business")
    return upsert_lookup(existing, new_district_values(spark, tables_dir), "geohash")


def run_build_district_dictionary(spark: SparkSession, tables_dir: str, dictionary_root: str) -> int:
    """Upsert the new cell values into the versioned dictionary at
    ``dictionary_root`` (created from ``district_dict`` when absent)."""
    if sinks.latest_version(spark, dictionary_root) is None:
        sinks.write_new_version(read_table(spark, tables_dir, "district_dict").select("geohash", "business"), dictionary_root)
    return sinks.publish_lookup(spark, dictionary_root, new_district_values(spark, tables_dir), "geohash")


def event_business_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's cell and its stored business districts."""
    return G.event_business_districts(read_ad_log(spark, tables_dir), read_table(spark, tables_dir, "district_dict"))


def business_district_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-district tags of each in-box row."""
    return G.business_district_tags(read_ad_log(spark, tables_dir), read_table(spark, tables_dir, "district_dict"))


def events_by_business_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per business district name."""
    return G.events_by_business_district(read_ad_log(spark, tables_dir), read_table(spark, tables_dir, "district_dict"))


def event_counts_by_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, impressions and clicks per geohash cell."""
    return G.event_counts_by_cell(read_ad_log(spark, tables_dir))


def geofence_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users seen within three kilometres of each business district, as an audience for local ads."""
    return G.geofence_audience(read_ad_log(spark, tables_dir), read_table(spark, tables_dir, "district_dict"))


def _parse(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
        f"THEN CAST(trim({c}) AS DOUBLE) END"
    )


IN_BOX_SQL = f"coalesce(({_parse('lat')}) BETWEEN 3 AND 54 AND ({_parse('long')}) BETWEEN 73 AND 136, false)"


def _spread(v: str) -> str:
    for shift, mask in [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)]:
        v = f"(({v}) | (({v}) << {shift})) & {mask}"
    return v


def _geohash_sql() -> str:
    x = f"CAST(floor((({_parse('long')}) + 180) / 360 * 1048576) AS BIGINT)"
    y = f"CAST(floor((({_parse('lat')}) + 90) / 180 * 1048576) AS BIGINT)"
    code = f"((({_spread(x)}) << 1) | ({_spread(y)}))"
    chars = [f"substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((({code}) >> {35 - 5 * i}) & 31) + 1 AS INTEGER), 1)"
             for i in range(8)]
    return " || ".join(chars)


GEOHASH_SQL = _geohash_sql()

DISTINCT_COORDINATES_SQL = f"SELECT DISTINCT lat, long FROM ad_log WHERE {IN_BOX_SQL}"
GEO_CELLS_SQL = f"SELECT lat, long, {GEOHASH_SQL} AS geohash FROM ({DISTINCT_COORDINATES_SQL})"
EVENT_COUNTS_BY_CELL_SQL = f"""
SELECT {GEOHASH_SQL} AS geohash, CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS BIGINT) AS shows,
  CAST(count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS BIGINT) AS clicks
FROM ad_log WHERE {IN_BOX_SQL} GROUP BY 1
"""
EVENT_BUSINESS_DISTRICTS_SQL = f"""
WITH c AS (SELECT sessionid, CASE WHEN {IN_BOX_SQL} THEN {GEOHASH_SQL} END AS geohash FROM ad_log)
SELECT c.sessionid, c.geohash, d.business FROM c LEFT JOIN district_dict d ON c.geohash = d.geohash
"""
EVENTS_BY_BUSINESS_DISTRICT_SQL = f"""
WITH c AS (SELECT {GEOHASH_SQL} AS geohash FROM ad_log WHERE {IN_BOX_SQL}),
items AS (SELECT unnest(string_split(d.business, ';')) AS business FROM c JOIN district_dict d ON c.geohash = d.geohash)
SELECT business, CAST(count(*) AS BIGINT) AS events FROM items WHERE business <> '' GROUP BY business
"""

_REPLY_VALUES_SQL = """
WITH r AS (
  SELECT lat, long, CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS fetched_at, http_status,
    CASE WHEN regexp_full_match(body, 'renderReverse&&renderReverse\\((.*)\\)', 's')
         THEN regexp_extract(body, '^renderReverse&&renderReverse\\((.*)\\)$', 1, 's') ELSE body END AS inner_body
  FROM geo_replies
), p AS (
  SELECT *, CASE WHEN json_valid(inner_body) AND json_type(CAST(inner_body AS JSON)) = 'OBJECT'
                 THEN CAST(inner_body AS JSON) END AS j
  FROM r
), v AS (
  SELECT lat, long, fetched_at,
    http_status = 200 AND json_type(j, '$.status') IN ('UBIGINT', 'BIGINT')
      AND CAST(json_extract_string(j, '$.status') AS BIGINT) = 0 AS ok,
    replace(coalesce(json_extract_string(j, '$.result.business'), ''), ',', ';') AS business,
    coalesce(array_to_string(list_sort(list_distinct(list_filter(
      json_extract_string(j, '$.result.pois[*].tag'), lambda t: t IS NOT NULL AND t <> ''))), ';'), '') AS from_pois
  FROM p
)
SELECT lat, long, fetched_at, coalesce(ok, false) AS ok, business, from_pois FROM v
"""

EXTRACT_BUSINESS_DISTRICTS_SQL = f"""
SELECT lat, long, fetched_at,
  CASE WHEN ok THEN (CASE WHEN business <> '' THEN business ELSE from_pois END) ELSE '' END AS business
FROM ({_REPLY_VALUES_SQL})
"""

GEOCODING_WORKLIST_SQL = f"""
WITH answered AS (SELECT lat, long FROM ({_REPLY_VALUES_SQL}) WHERE ok),
points AS (SELECT lat, long, count(*) AS events FROM ad_log WHERE {IN_BOX_SQL} GROUP BY lat, long)
SELECT * FROM points ANTI JOIN answered USING (lat, long)
"""

BUILD_DISTRICT_DICTIONARY_SQL = f"""
WITH b AS ({EXTRACT_BUSINESS_DISTRICTS_SQL}),
pts AS ({GEO_CELLS_SQL}),
nv AS (
  SELECT pts.geohash, max(coalesce(b.business, '')) AS business
  FROM pts LEFT JOIN b ON pts.lat = b.lat AND pts.long = b.long GROUP BY pts.geohash
)
SELECT geohash, business FROM nv
UNION ALL
SELECT geohash, business FROM district_dict WHERE geohash NOT IN (SELECT geohash FROM nv)
"""

BUSINESS_DISTRICT_TAGS_SQL = f"""
WITH c AS (SELECT sessionid, {GEOHASH_SQL} AS geohash FROM ad_log WHERE {IN_BOX_SQL}),
j AS (
  SELECT c.sessionid, regexp_replace(d.business, ';+$', '') AS b
  FROM c JOIN district_dict d ON c.geohash = d.geohash
  WHERE NOT (d.business IS NULL OR regexp_full_match(d.business, '{JAVA_WHITESPACE_CLASS}*'))
)
SELECT sessionid, unnest(string_split(b, ';')) AS tag, CAST(1 AS BIGINT) AS weight FROM j WHERE b <> ''
"""


def _centre_sql(low_bit: int, span: int) -> str:
    """The middle of a cell in degrees, from every other bit of its ``code``, the lowest being ``low_bit``."""
    place = " + ".join(f"(((code >> {2 * i + low_bit}) & 1) << {i})" for i in range(20))
    return f"(({place}) + 0.5::DOUBLE) / 1048576 * {span} - {span // 2}"


_CODE_SQL = " + ".join(f"((instr('0123456789bcdefghjkmnpqrstuvwxyz', geohash[{i + 1}]) - 1) << {35 - 5 * i})" for i in range(8))
GEOFENCE_AUDIENCE_SQL = f"""
WITH d AS (
  SELECT CAST({_CODE_SQL} AS BIGINT) AS code, unnest(string_split(regexp_replace(business, ';+$', ''), ';')) AS business FROM district_dict
  WHERE regexp_full_match(geohash, '[0-9b-hjkmnp-z]{{8}}') AND NOT regexp_full_match(business, '{JAVA_WHITESPACE_CLASS}*|;+')
),
c AS (SELECT business, radians({_centre_sql(0, 180)}) AS y, radians({_centre_sql(1, 360)}) AS x FROM d),
r AS (SELECT row_number() OVER () AS n, {primary_id_sql()} AS user_id, radians({_parse('lat')}) AS y, radians({_parse('long')}) AS x FROM ad_log WHERE {IN_BOX_SQL}),
near AS (
  SELECT DISTINCT n, user_id, business FROM r JOIN c ON abs(r.y - c.y) < 0.001
    AND 2 * 6371000 * asin(sqrt(pow(sin((r.y - c.y) / 2), 2) + cos(r.y) * cos(c.y) * pow(sin((r.x - c.x) / 2), 2))) <= 3000
)
SELECT business, user_id, count(*) AS events FROM near WHERE user_id IS NOT NULL GROUP BY 1, 2
"""
