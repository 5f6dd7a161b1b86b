"""Operators over stored profiles and sketch-based dashboard aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.joins import small_side
from adlens.session import work_folder, write_and_reload

# Relative standard deviation of the HyperLogLog++ sketches. At 0.01 the
# sketch has 2^14 registers (about 12 KB per group) and estimates stay
# within a few percent; small groups are counted almost exactly.
HLL_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def profile_rollup(profile_days: DataFrame) -> DataFrame:
    """``user_id, tag, weight, days`` over all stored days.

    Every tag element counts (repeats within a row included). Elements are
    first summed per (user, day, tag), so the day count is a plain count of
    the second aggregation rather than a distinct aggregate.
    """
    elements = profile_days.select("user_id", "day", F.inline("tags"))
    per_day = elements.groupBy("user_id", "day", "tag").agg(F.sum("weight").alias("weight"))
    return per_day.groupBy("user_id", "tag").agg(
        F.sum("weight").cast("bigint").alias("weight"), F.count(F.lit(1)).alias("days")
    )


def upsert_day_profiles(stored: DataFrame, new: DataFrame) -> DataFrame:
    """``user_id, tags``: every profile of ``new``, unique by user, and each of ``stored``, of the same day, whose user
    has none there. One join reads each side once, so that new profiles are not built a second time for their keys."""
    old = stored.groupBy("user_id").agg(F.collect_list(F.struct("tags")).alias("old"))
    both = old.join(new.select("user_id", F.array(F.struct("tags")).alias("new")), "user_id", "full_outer")
    return both.select("user_id", F.inline(F.coalesce("new", "old")))


def profile_changes(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """``upsert_no, user_id, day, tag, old_weight, new_weight`` for each tag that a batch of ``batches`` adds,
    changes or removes, batches being upserted into ``stored`` by rising ``upsert_no``.

    A profile (``user_id, day, tags``, unique in a batch) meets only the one it replaces: its tags are sent to its
    own batch as new and to the next batch that replaces it as old. NULL tags and weights are ignored.
    """
    profiles = batches.select("user_id", "day", "upsert_no", "tags").unionByName(stored.select("user_id", "day", "tags"), allowMissingColumns=True)
    versions = Window.partitionBy("user_id", "day").orderBy(F.asc_nulls_first("upsert_no"))
    tags = profiles.withColumn("next", F.lead("upsert_no").over(versions)).select("user_id", "day", "upsert_no", "next", F.inline("tags"))
    weights = tags.where("tag is not null and weight is not null")
    old, new = (weights.where(f"{at} is not null").select(F.col(at).alias("upsert_no"), "user_id", "day", "tag", F.col("weight").alias(name)) for at, name in (("next", "old_weight"), ("upsert_no", "new_weight")))
    both = new.unionByName(old, allowMissingColumns=True).groupBy("upsert_no", "user_id", "day", "tag")
    return both.agg(F.sum("old_weight").alias("old_weight"), F.sum("new_weight").alias("new_weight")).where(~F.col("old_weight").eqNullSafe(F.col("new_weight")))


def approx_distinct_by(rows: DataFrame, key: str, value: str, name: str, rsd: float = HLL_RSD) -> DataFrame:
    """``key, name``: HyperLogLog++ estimate of distinct non-NULL ``value`` per key.

    A sketch per group merges partial sketches across tasks, so no distinct
    values cross the shuffle.
    """
    return rows.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(name))


def approx_reach(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``key, name``: estimated distinct ``value`` per key, for many keys of which most are rare.

    These sketches hold a few bytes for a key with few values and grow up to 8 KB, where
    ``approx_distinct_by`` takes its full size for every key and task.
    """
    return rows.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, 13)).cast("bigint").alias(name))


def winprice_quantiles(events: DataFrame, key: str = "provincename", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``key, wins, p50, p90, p99`` of winning prices (iswin = 1, price not NULL)."""
    wins = events.where((F.col("iswin") == 1) & F.col("winprice").isNotNull())
    q = F.percentile_approx("winprice", [0.5, 0.9, 0.99], accuracy)
    return wins.groupBy(key).agg(F.count(F.lit(1)).alias("wins"), q.alias("q")).select(
        key, "wins", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def lookalike_scores(profiles: DataFrame, seeds: DataFrame) -> DataFrame:
    """``user_id, score`` for each user of ``profiles`` (``user_id, tag,
    weight``) outside ``seeds`` (distinct ``user_id``): the cosine between the
    user's tag weights and the mean of the seeds' weights, each scaled to
    length 1. Without seeds there are no rows.
    """
    folder = work_folder(profiles.sparkSession, "lookalike")
    profiles = write_and_reload(profiles, f"{folder}/profiles")
    length = F.sqrt(F.sum(F.col("weight").cast("double") ** 2))
    seed_rows = profiles.join(seeds, "user_id")
    unit = seed_rows.join(seed_rows.groupBy("user_id").agg(length.alias("length")), "user_id")
    centre = write_and_reload(unit.groupBy("tag").agg(F.sum(F.col("weight") / F.col("length")).alias("c")), f"{folder}/centre")
    centre_length = centre.agg(F.sqrt(F.sum(F.col("c") ** 2))).first()[0]  # one number; NULL without seeds
    others = profiles.join(seeds, "user_id", "left_anti").join(small_side(centre), "tag", "left")
    dot = F.coalesce(F.sum(F.col("weight") * F.col("c")), F.lit(0.0))
    score = F.least(dot / (length * F.lit(centre_length).cast("double")), F.lit(1.0))
    return others.where(F.lit(centre_length is not None)).groupBy("user_id").agg(score.alias("score"))
