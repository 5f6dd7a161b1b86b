"""Identity jobs: device graph, linked identities, unified and daily
profiles, and the person graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.tags import tags_business
from adlens.operators import identity as I
from adlens.operators.components import connected_components
from adlens.operators.geo import with_cell_business
from adlens.operators.profiles import profile_rollup as rollup
from adlens.operators.profiles import upsert_day_profiles
from adlens.operators.tagging import profile_arrays
from adlens.plans.apps import tagging_dictionary
from adlens.plans.geo import GEOHASH_SQL, IN_BOX_SQL
from adlens.plans.sqltext import all_ids_sql, blank, event_tags_sql
from adlens.sources import sinks
from adlens.session import work_folder
from adlens.sources.tables import read_ad_log, read_table

# The day the daily profile jobs build, as YYYYMMDD.
PROFILE_DAY = "20260302"


def identity_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex records of the device graph (payload on each row's first ID)."""
    return I.identity_vertices(
        read_ad_log(spark, tables_dir), tagging_dictionary(spark, tables_dir), read_table(spark, tables_dir, "stop_words")
    )


def identity_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct star edges from each row's first ID to all of its IDs."""
    return I.identity_edges(read_ad_log(spark, tables_dir))


def device_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device ID with the label of its linked identity."""
    return I.device_components(read_ad_log(spark, tables_dir))


def unified_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tag profile per linked identity."""
    return I.unified_profiles(
        read_ad_log(spark, tables_dir), tagging_dictionary(spark, tables_dir), read_table(spark, tables_dir, "stop_words")
    )


def unified_profiles_with_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tag profile per linked identity, with its rows' business districts as further tags."""
    events = with_cell_business(read_ad_log(spark, tables_dir), read_table(spark, tables_dir, "district_dict"))
    return I.unified_profiles(events, tagging_dictionary(spark, tables_dir), read_table(spark, tables_dir, "stop_words"),
                              extra_rules=[tags_business("cell_business")])


def campaign_reach_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people each ad order reached, and how often each saw it."""
    return I.campaign_reach_frequency(read_ad_log(spark, tables_dir))


def shared_device_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device IDs shared with at least 20 other IDs."""
    return I.shared_device_ids(read_ad_log(spark, tables_dir), 20)


def component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member IDs and rows of every linked identity."""
    return I.component_sizes(read_ad_log(spark, tables_dir))


def _day_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_arrays(unified_profiles(spark, tables_dir))


def merged_profile_store(old: DataFrame, new: DataFrame, day: str, replace_day: bool) -> DataFrame:
    """The store after writing ``new`` (``user_id, tags``) as day ``day``."""
    others = old.where(F.col("day") != day)
    merged = new if replace_day else upsert_day_profiles(old.where(F.col("day") == day), new)
    return others.unionByName(merged.select("user_id", F.lit(day).alias("day"), "tags"))


def daily_unified_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile store after upserting the day's unified profiles."""
    old = read_table(spark, tables_dir, "profile_days").select("user_id", "day", "tags")
    return merged_profile_store(old, _day_profiles(spark, tables_dir), PROFILE_DAY, replace_day=False)


def daily_profiles_replace_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile store after replacing the whole day with new profiles."""
    old = read_table(spark, tables_dir, "profile_days").select("user_id", "day", "tags")
    return merged_profile_store(old, _day_profiles(spark, tables_dir), PROFILE_DAY, replace_day=True)


def run_daily_profiles(
    spark: SparkSession, tables_dir: str, store_root: str, day: str = PROFILE_DAY, replace_day: bool = False
) -> int:
    """Build the day's unified profiles and write them into the versioned
    store at ``store_root`` (created from ``profile_days`` when absent)."""
    if not sinks.profile_store_exists(spark, store_root):
        sinks.seed_profile_store(spark, store_root, read_table(spark, tables_dir, "profile_days"))
    return sinks.upsert_profile_day(spark, store_root, day, _day_profiles(spark, tables_dir), replace_day)


def run_profile_upserts(spark: SparkSession, tables_dir: str, store_root: str) -> None:
    """Create the store from ``profile_days`` when absent, then upsert the
    batches of ``profile_upserts`` in order, each as one new version."""
    if not sinks.profile_store_exists(spark, store_root):
        sinks.seed_profile_store(spark, store_root, read_table(spark, tables_dir, "profile_days"))
    upserts = read_table(spark, tables_dir, "profile_upserts")
    for row in upserts.select("upsert_no").distinct().orderBy("upsert_no").collect():
        sinks.upsert_profiles(spark, store_root, upserts.where(F.col("upsert_no") == row["upsert_no"]))


def daily_profiles_store_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile store read back after all upsert batches."""
    root = f"{work_folder(spark, 'profile-store')}/store"
    run_profile_upserts(spark, tables_dir, root)
    return sinks.read_profile_store(spark, root)


def profile_history_by_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily profiles brought together per linked identity."""
    return I.profile_history(read_ad_log(spark, tables_dir), daily_profiles_store_read(spark, tables_dir))


def profile_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily profiles summed over all days."""
    return rollup(read_table(spark, tables_dir, "profile_days"))


def _person_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes = read_table(spark, tables_dir, "person_nodes")
    links = read_table(spark, tables_dir, "person_links").select("src", "dst")
    vertices = (
        nodes.select("id")
        .unionByName(links.select(F.col("src").alias("id")))
        .unionByName(links.select(F.col("dst").alias("id")))
    )
    return connected_components(links, vertices)


def person_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the person graph, labelled by smallest member id."""
    return _person_components(spark, tables_dir)


def person_component_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and age of the people in each component, sorted by name, then
    age with NULL first."""
    nodes = read_table(spark, tables_dir, "person_nodes").select("id", "name", "age")
    comps = _person_components(spark, tables_dir)
    people = comps.join(nodes, "id")
    members = F.array_sort(
        F.collect_list(F.struct("name", "age")),
        lambda a, b: F.when(a["name"] < b["name"], -1)
        .when(a["name"] > b["name"], 1)
        .when(a["age"].isNull() & b["age"].isNull(), 0)
        .when(a["age"].isNull(), -1)
        .when(b["age"].isNull(), 1)
        .when(a["age"] < b["age"], -1)
        .when(a["age"] > b["age"], 1)
        .otherwise(0),
    )
    return people.groupBy("component").agg(members.alias("members"))


EDGE_SQL = """
WITH ids AS (
  SELECT list_filter([
    CASE WHEN imei <> '' THEN 'TM:' || imei END, CASE WHEN mac <> '' THEN 'MC:' || mac END,
    CASE WHEN idfa <> '' THEN 'ID:' || idfa END, CASE WHEN androidid <> '' THEN 'AD:' || androidid END,
    CASE WHEN openudid <> '' THEN 'OU:' || openudid END,
    CASE WHEN imeimd5 <> '' THEN 'TMM:' || imeimd5 END, CASE WHEN macmd5 <> '' THEN 'MCM:' || macmd5 END,
    CASE WHEN idfamd5 <> '' THEN 'IDM:' || idfamd5 END, CASE WHEN androididmd5 <> '' THEN 'ADM:' || androididmd5 END,
    CASE WHEN openudidmd5 <> '' THEN 'OUM:' || openudidmd5 END,
    CASE WHEN imeisha1 <> '' THEN 'TMS:' || imeisha1 END, CASE WHEN macsha1 <> '' THEN 'MCS:' || macsha1 END,
    CASE WHEN idfasha1 <> '' THEN 'IDS:' || idfasha1 END, CASE WHEN androididsha1 <> '' THEN 'ADS:' || androididsha1 END,
    CASE WHEN openudidsha1 <> '' THEN 'OUS:' || openudidsha1 END
  ], lambda x: x IS NOT NULL) AS ids FROM ad_log
)
SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM ids WHERE len(ids) > 0
"""

IDENTITY_EDGES_SQL = EDGE_SQL


def _components_sql(edges: str, vertices: str) -> str:
    """Components by label propagation to the fixed point (a recursive CTE
    with set semantics), then the smallest reachable label."""
    return f"""
WITH RECURSIVE e AS (
  SELECT src AS a, dst AS b FROM ({edges}) UNION SELECT dst, src FROM ({edges})
), v AS ({vertices}),
reach(id, label) AS (
  SELECT id, id FROM v
  UNION
  SELECT e.b, r.label FROM reach r JOIN e ON e.a = r.id
)
SELECT id, min(label) AS component FROM reach GROUP BY id
"""


DEVICE_IDENTITY_COMPONENTS_SQL = _components_sql(EDGE_SQL, f"SELECT DISTINCT dst AS id FROM ({EDGE_SQL})")
PERSON_COMPONENTS_SQL = _components_sql(
    "SELECT src, dst FROM person_links",
    "SELECT id FROM person_nodes UNION SELECT src FROM person_links UNION SELECT dst FROM person_links",
)
PERSON_COMPONENT_MEMBERS_SQL = f"""
SELECT c.component, list({{'name': n.name, 'age': n.age}} ORDER BY n.name, n.age NULLS FIRST) AS members
FROM ({PERSON_COMPONENTS_SQL}) c JOIN person_nodes n ON c.id = n.id GROUP BY c.component
"""
PROFILE_ROLLUP_SQL = """
WITH el AS (SELECT user_id, day, unnest(tags) AS t FROM profile_days),
per_day AS (SELECT user_id, day, t.tag AS tag, sum(t.weight) AS weight FROM el GROUP BY 1, 2, 3)
SELECT user_id, tag, CAST(sum(weight) AS BIGINT) AS weight, CAST(count(*) AS BIGINT) AS days FROM per_day GROUP BY 1, 2
"""
SHARED_DEVICE_IDS_SQL = f"""
WITH rows AS (SELECT list_distinct(list(dst)) AS ids FROM ({EDGE_SQL}) GROUP BY src),
x AS (
  SELECT list_filter([
    CASE WHEN imei <> '' THEN 'TM:' || imei END, CASE WHEN mac <> '' THEN 'MC:' || mac END,
    CASE WHEN idfa <> '' THEN 'ID:' || idfa END, CASE WHEN androidid <> '' THEN 'AD:' || androidid END,
    CASE WHEN openudid <> '' THEN 'OU:' || openudid END,
    CASE WHEN imeimd5 <> '' THEN 'TMM:' || imeimd5 END, CASE WHEN macmd5 <> '' THEN 'MCM:' || macmd5 END,
    CASE WHEN idfamd5 <> '' THEN 'IDM:' || idfamd5 END, CASE WHEN androididmd5 <> '' THEN 'ADM:' || androididmd5 END,
    CASE WHEN openudidmd5 <> '' THEN 'OUM:' || openudidmd5 END,
    CASE WHEN imeisha1 <> '' THEN 'TMS:' || imeisha1 END, CASE WHEN macsha1 <> '' THEN 'MCS:' || macsha1 END,
    CASE WHEN idfasha1 <> '' THEN 'IDS:' || idfasha1 END, CASE WHEN androididsha1 <> '' THEN 'ADS:' || androididsha1 END,
    CASE WHEN openudidsha1 <> '' THEN 'OUS:' || openudidsha1 END
  ], lambda x: x IS NOT NULL) AS ids FROM ad_log
),
one AS (SELECT unnest(ids) AS id, ids FROM x WHERE len(ids) > 0),
pairs AS (SELECT DISTINCT id, unnest(ids) AS other FROM one),
linked AS (SELECT id, count(*) AS linked_ids FROM pairs WHERE id <> other GROUP BY id),
ev AS (SELECT id, count(*) AS events FROM one GROUP BY id)
SELECT l.id, CAST(l.linked_ids AS BIGINT) AS linked_ids, CAST(ev.events AS BIGINT) AS events
FROM linked l JOIN ev ON l.id = ev.id WHERE l.linked_ids >= 20
"""
COMPONENT_SIZES_SQL = f"""
WITH c AS ({DEVICE_IDENTITY_COMPONENTS_SQL}),
x AS (
  SELECT list_filter([
    CASE WHEN imei <> '' THEN 'TM:' || imei END, CASE WHEN mac <> '' THEN 'MC:' || mac END,
    CASE WHEN idfa <> '' THEN 'ID:' || idfa END, CASE WHEN androidid <> '' THEN 'AD:' || androidid END,
    CASE WHEN openudid <> '' THEN 'OU:' || openudid END,
    CASE WHEN imeimd5 <> '' THEN 'TMM:' || imeimd5 END, CASE WHEN macmd5 <> '' THEN 'MCM:' || macmd5 END,
    CASE WHEN idfamd5 <> '' THEN 'IDM:' || idfamd5 END, CASE WHEN androididmd5 <> '' THEN 'ADM:' || androididmd5 END,
    CASE WHEN openudidmd5 <> '' THEN 'OUM:' || openudidmd5 END,
    CASE WHEN imeisha1 <> '' THEN 'TMS:' || imeisha1 END, CASE WHEN macsha1 <> '' THEN 'MCS:' || macsha1 END,
    CASE WHEN idfasha1 <> '' THEN 'IDS:' || idfasha1 END, CASE WHEN androididsha1 <> '' THEN 'ADS:' || androididsha1 END,
    CASE WHEN openudidsha1 <> '' THEN 'OUS:' || openudidsha1 END
  ], lambda x: x IS NOT NULL) AS ids FROM ad_log
),
r AS (SELECT c.component, count(*) AS events FROM x JOIN c ON x.ids[1] = c.id WHERE len(x.ids) > 0 GROUP BY 1),
s AS (SELECT component, count(*) AS ids FROM c GROUP BY 1)
SELECT s.component AS user_id, CAST(s.ids AS BIGINT) AS ids, CAST(coalesce(r.events, 0) AS BIGINT) AS events
FROM s LEFT JOIN r ON s.component = r.component
"""

UNIFIED_PROFILES_SQL = f"""
WITH comps AS ({DEVICE_IDENTITY_COMPONENTS_SQL}),
keyed AS (SELECT * FROM (SELECT *, {all_ids_sql()} AS ids FROM ad_log) WHERE len(ids) > 0),
firsts AS (SELECT *, ids[1] AS first_id FROM keyed),
t AS ({event_tags_sql(key='first_id', source='firsts')}),
per AS (SELECT c.component AS user_id, t.tag, t.weight FROM t JOIN comps c ON t.k = c.id),
mem AS (SELECT component AS user_id, id AS tag, CAST(0 AS BIGINT) AS weight FROM comps)
SELECT user_id, tag, CAST(sum(weight) AS BIGINT) AS weight
FROM (SELECT * FROM per UNION ALL SELECT * FROM mem) GROUP BY user_id, tag
"""

IDENTITY_VERTICES_SQL = f"""
WITH keyed AS MATERIALIZED (
  SELECT * FROM (SELECT *, row_number() OVER () AS rk, {all_ids_sql()} AS ids FROM ad_log) WHERE len(ids) > 0
),
t AS ({event_tags_sql(key='rk', source='keyed')}),
tl AS (SELECT k AS rk, list({{'tag': tag, 'weight': weight}}) AS tags FROM t GROUP BY k),
payload AS (
  SELECT keyed.rk, keyed.sessionid, keyed.ids,
    list_sort(list_concat(list_transform(keyed.ids, lambda i: {{'tag': i, 'weight': CAST(0 AS BIGINT)}}),
                          coalesce(tl.tags, []))) AS tags
  FROM keyed LEFT JOIN tl ON keyed.rk = tl.rk
),
exploded AS (SELECT sessionid, tags, unnest(ids) AS id, generate_subscripts(ids, 1) AS pos FROM payload)
SELECT sessionid, id, CAST(pos - 1 AS INTEGER) AS pos,
  CASE WHEN pos = 1 THEN tags ELSE list_filter(tags, lambda x: false) END AS tags
FROM exploded
"""


def _daily_sql(replace_day: bool) -> str:
    kept = "" if replace_day else f"""
UNION ALL
SELECT user_id, day, tags FROM profile_days WHERE day = '{PROFILE_DAY}' AND user_id NOT IN (SELECT user_id FROM new)"""
    return f"""
WITH up AS ({UNIFIED_PROFILES_SQL}),
new AS (SELECT user_id, list({{'tag': tag, 'weight': weight}} ORDER BY tag, weight) AS tags FROM up GROUP BY user_id)
SELECT user_id, day, tags FROM profile_days WHERE day <> '{PROFILE_DAY}'
UNION ALL
SELECT user_id, '{PROFILE_DAY}' AS day, tags FROM new{kept}
"""


DAILY_UNIFIED_PROFILES_SQL = _daily_sql(replace_day=False)
DAILY_PROFILES_REPLACE_DAY_SQL = _daily_sql(replace_day=True)

UNIFIED_PROFILES_WITH_DISTRICTS_SQL = f"""
WITH comps AS ({DEVICE_IDENTITY_COMPONENTS_SQL}),
keyed AS (
  SELECT c.component, regexp_replace(d.business, ';+$', '') AS names
  FROM (SELECT *, {all_ids_sql()} AS ids FROM ad_log) e
  JOIN comps c ON c.id = e.ids[1]
  JOIN district_dict d ON d.geohash = (CASE WHEN {IN_BOX_SQL} THEN {GEOHASH_SQL} END)
  WHERE NOT {blank('d.business')}
),
districts AS (SELECT component AS user_id, unnest(string_split(names, ';')) AS tag, 1 AS weight FROM keyed WHERE names <> '')
SELECT user_id, tag, CAST(sum(weight) AS BIGINT) AS weight
FROM (SELECT * FROM ({UNIFIED_PROFILES_SQL}) UNION ALL SELECT * FROM districts) GROUP BY user_id, tag
"""

DAILY_PROFILES_STORE_READ_SQL = """
SELECT user_id, day, arg_max(tags, upsert_no) AS tags FROM (
  SELECT user_id, day, tags, upsert_no FROM profile_upserts UNION ALL SELECT user_id, day, tags, -1 FROM profile_days
) GROUP BY user_id, day
"""

LINKED_IDS_SQL = f"""
SELECT e.*, list_filter({all_ids_sql()}, lambda x: NOT list_contains(p.shared, x)) AS ids
FROM ad_log e CROSS JOIN (SELECT coalesce(list(id), []) AS shared FROM ({SHARED_DEVICE_IDS_SQL})) p
"""
_LINKED_EDGES_SQL = f"SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM ({LINKED_IDS_SQL}) WHERE len(ids) > 0"

#: Each ID but placeholders with the smallest ID of its person.
LINKED_PEOPLE_SQL = _components_sql(_LINKED_EDGES_SQL, f"SELECT DISTINCT dst AS id FROM ({_LINKED_EDGES_SQL})")

CAMPAIGN_REACH_FREQUENCY_SQL = f"""
WITH people AS ({LINKED_PEOPLE_SQL}),
seen AS (
  SELECT e.adorderid, p.component, count(*) AS frequency FROM ({LINKED_IDS_SQL}) e JOIN people p ON p.id = e.ids[1]
  WHERE requestmode = 2 AND iseffective = 1 AND adorderid <> 0 GROUP BY 1, 2
)
SELECT adorderid, frequency, count(*) AS people FROM seen GROUP BY 1, 2
"""

_STORE_ROWS_SQL = f"""
SELECT user_id, day, t.tag AS tag, t.weight AS weight FROM (SELECT user_id, day, unnest(tags) AS t FROM ({DAILY_PROFILES_STORE_READ_SQL}))
WHERE t.tag IS NOT NULL AND t.weight IS NOT NULL
"""
_HISTORY_EDGES_SQL = f"""
{_LINKED_EDGES_SQL} UNION SELECT user_id, tag FROM ({_STORE_ROWS_SQL}) WHERE weight = 0
AND user_id NOT IN (SELECT id FROM ({SHARED_DEVICE_IDS_SQL})) AND tag NOT IN (SELECT id FROM ({SHARED_DEVICE_IDS_SQL}))
"""
#: Each ID of the log and the profile store with the smallest ID of its person.
HISTORY_LABELS_SQL = _components_sql(_HISTORY_EDGES_SQL, f"SELECT DISTINCT user_id AS id FROM ({DAILY_PROFILES_STORE_READ_SQL}) UNION SELECT dst FROM ({_HISTORY_EDGES_SQL})")
PROFILE_HISTORY_BY_IDENTITY_SQL = f"""
WITH labels AS ({HISTORY_LABELS_SQL})
SELECT l.component AS user_id, r.day, r.tag, CAST(sum(r.weight) AS BIGINT) AS weight
FROM ({_STORE_ROWS_SQL}) r JOIN labels l ON l.id = r.user_id GROUP BY 1, 2, 3
"""
