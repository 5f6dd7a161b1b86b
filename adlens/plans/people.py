"""Jobs about people over time and about the graphs that link them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import graphs
from adlens.operators import people as P
from adlens.operators.profiles import profile_changes
from adlens.plans.identity import LINKED_IDS_SQL, LINKED_PEOPLE_SQL
from adlens.plans.reports import REQUEST_TIME_SQL
from adlens.plans.sqltext import all_ids_sql
from adlens.sources.tables import read_ad_log, read_table


def click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click with the last impression of its ad order that the person saw within a day before."""
    return P.click_attribution(read_ad_log(spark, tables_dir))


def usage_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's sessions of use, with their length, rows, apps and clicks."""
    return P.usage_sessions(read_ad_log(spark, tables_dir))


def returning_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the people first seen on a day come back on each later day."""
    return P.returning_people(read_ad_log(spark, tables_dir))


def tightly_knit_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How tightly the device IDs around each ID are linked: device farms are, strangers with a placeholder not."""
    return graphs.neighbour_closeness(graphs.linked_id_pairs(read_ad_log(spark, tables_dir)))


def person_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The influence of each person in the person graph, where links to influential people count for more."""
    links = read_table(spark, tables_dir, "person_links").select("src", "dst")
    ends = links.select(F.explode(F.array("src", "dst")).alias("id"))
    return graphs.influence(read_table(spark, tables_dir, "person_nodes").select("id").unionByName(ends), links)


def profile_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which profile tags each batch of upserts added, changed or removed."""
    return profile_changes(read_table(spark, tables_dir, "profile_days"), read_table(spark, tables_dir, "profile_upserts"))


_ROWS_SQL = f"""
SELECT r.*, p.component AS person, {REQUEST_TIME_SQL} AS t
FROM ({LINKED_IDS_SQL}) r LEFT JOIN ({LINKED_PEOPLE_SQL}) p ON p.id = r.ids[1]
"""

CLICK_ATTRIBUTION_SQL = f"""
WITH r AS MATERIALIZED (
  SELECT row_number() OVER () AS n, * FROM (
    SELECT sessionid, adorderid, requestmode, person, t FROM ({_ROWS_SQL}) WHERE iseffective = 1 AND adorderid <> 0 AND requestmode IN (2, 3))
),
m AS (
  SELECT c.n, arg_min(s.sessionid, (-epoch(s.t), s.sessionid)) AS shown_sessionid, min(epoch(c.t) - epoch(s.t)) AS seconds
  FROM r c JOIN r s ON c.requestmode = 3 AND s.requestmode = 2 AND s.person = c.person AND s.adorderid = c.adorderid
    AND s.t <= c.t AND s.t >= c.t - INTERVAL 86400 SECOND GROUP BY c.n
)
SELECT r.sessionid, r.adorderid, m.shown_sessionid, CAST(m.seconds AS BIGINT) AS seconds FROM r LEFT JOIN m ON m.n = r.n WHERE requestmode = 3
"""

USAGE_SESSIONS_SQL = f"""
WITH r AS (SELECT person, t, requestdate, appid, requestmode = 3 AND iseffective = 1 AS click FROM ({_ROWS_SQL}) WHERE person IS NOT NULL AND t IS NOT NULL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY person ORDER BY t) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS pause FROM r),
s AS (SELECT *, sum(pause) OVER (PARTITION BY person ORDER BY t) AS session FROM g)
SELECT person AS user_id, min(requestdate) AS started_at, max(requestdate) AS ended_at, count(*) AS events,
  count(DISTINCT appid) FILTER (WHERE appid <> '') AS apps, count(*) FILTER (WHERE click) AS clicks
FROM s GROUP BY person, session
"""

RETURNING_PEOPLE_SQL = f"""
WITH r AS (SELECT DISTINCT person, CAST(t AS DATE) AS day FROM ({_ROWS_SQL}) WHERE person IS NOT NULL AND t IS NOT NULL)
SELECT first_day, day, count(*) AS people FROM (SELECT *, min(day) OVER (PARTITION BY person) AS first_day FROM r) GROUP BY ALL
"""

TIGHTLY_KNIT_DEVICES_SQL = f"""
WITH i AS (SELECT DISTINCT {all_ids_sql()} AS ids FROM ad_log),
o AS (SELECT unnest(ids) AS a, ids FROM i), q AS (SELECT a, unnest(ids) AS b FROM o),
l AS MATERIALIZED (SELECT DISTINCT a, b FROM q WHERE a <> b),
n AS (SELECT a AS id, count(*) AS linked_ids FROM l GROUP BY a HAVING count(*) >= 2),
t AS (SELECT x.a AS id, count(*) AS triangles FROM l x JOIN l y ON x.b = y.a JOIN l z ON z.a = x.a AND z.b = y.b WHERE x.b < y.b GROUP BY x.a)
SELECT n.id, linked_ids, coalesce(triangles, 0) AS triangles, coalesce(triangles, 0) / (linked_ids * (linked_ids - 1) / 2) AS closeness
FROM n LEFT JOIN t ON t.id = n.id
"""

PROFILE_CHANGE_FEED_SQL = """
WITH v AS (SELECT user_id, day, upsert_no, tags FROM profile_upserts UNION ALL SELECT user_id, day, -1, tags FROM profile_days),
c AS (SELECT *, lag(tags) OVER w AS old_tags FROM v WINDOW w AS (PARTITION BY user_id, day ORDER BY upsert_no)),
e AS (
  SELECT user_id, day, upsert_no, unnest(tags) AS t, true AS new FROM c WHERE upsert_no >= 0
  UNION ALL SELECT user_id, day, upsert_no, unnest(old_tags), false FROM c WHERE upsert_no >= 0
),
s AS (
  SELECT upsert_no, user_id, day, t.tag AS tag, CAST(sum(t.weight) FILTER (WHERE NOT new) AS BIGINT) AS old_weight,
    CAST(sum(t.weight) FILTER (WHERE new) AS BIGINT) AS new_weight FROM e WHERE t.tag IS NOT NULL AND t.weight IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT * FROM s WHERE old_weight IS DISTINCT FROM new_weight
"""
