"""Dashboard jobs backed by mergeable sketches (HyperLogLog++, quantiles).

At scale, distinct users per province or per tag are estimated with one
sketch per group: partial sketches merge across tasks, so neither distinct
values nor per-user rows cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import has_device_id, primary_user_id
from adlens.operators import profiles as P
from adlens.operators import tagging as G
from adlens.plans.apps import tagging_dictionary
from adlens.plans.identity import DAILY_PROFILES_STORE_READ_SQL, run_profile_upserts
from adlens.session import work_folder
from adlens.sources.tag_summaries import renew_tag_summaries, tag_audiences
from adlens.sources.tag_summaries import tag_overlap as overlap
from adlens.sources.tables import read_ad_log, read_table


def approx_distinct_users_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct primary user keys per province (every province
    of the log appears; rows without a key count toward no user)."""
    events = read_ad_log(spark, tables_dir)
    user = F.when(has_device_id(), primary_user_id())
    rows = events.select("provincename", user.alias("user_id"))
    return P.approx_distinct_by(rows, "provincename", "user_id", "users_estimate")


def approx_winprice_quantiles_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile winning price per province."""
    return P.winprice_quantiles(read_ad_log(spark, tables_dir), "provincename")


def approx_tag_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per tag, sketched straight from tag rows
    (no per-user profile aggregation first)."""
    keyed = G.keyed_events(read_ad_log(spark, tables_dir)).where(F.col("user_id").isNotNull())
    rows = G.event_tag_rows(keyed, tagging_dictionary(spark, tables_dir), read_table(spark, tables_dir, "stop_words"),
                            keep=["user_id"])
    return P.approx_reach(rows, "tag", "user_id", "users_estimate")


def tag_overlap_by_days(
    spark: SparkSession, tables_dir: str, tag: str = "D00010001", first_day: str = "20260227", last_day: str = "20260303"
) -> DataFrame:
    """How far the audience of ``tag`` overlaps that of every other tag over some days, estimated from summaries
    of the profile store after all upserts."""
    root = work_folder(spark, "tag-overlap")
    run_profile_upserts(spark, tables_dir, f"{root}/profiles")
    renew_tag_summaries(spark, f"{root}/profiles", f"{root}/summaries")
    return overlap(tag_audiences(spark, f"{root}/summaries", first_day, last_day), tag)


#: The exact numbers that ``tag_overlap_by_days`` estimates.
EXACT_TAG_OVERLAP_SQL = f"""
WITH e AS (SELECT user_id, unnest(tags) AS t FROM ({DAILY_PROFILES_STORE_READ_SQL}) WHERE day BETWEEN '20260227' AND '20260303'),
h AS (SELECT DISTINCT t.tag AS tag, user_id FROM e WHERE t.tag IS NOT NULL AND t.weight > 0),
c AS (SELECT user_id FROM h WHERE tag = 'D00010001')
SELECT tag, count(c.user_id) AS both_users, count(*) - count(c.user_id) AS tag_only_users, (SELECT count(*) FROM c) - count(c.user_id) AS t_only_users
FROM h LEFT JOIN c ON c.user_id = h.user_id WHERE tag <> 'D00010001' GROUP BY tag
"""
