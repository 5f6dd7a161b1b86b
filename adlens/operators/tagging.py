"""Event tags and user profiles.

An event's tags are the bag union of the standard rules: ad-slot type and
name, channel, app (blank names resolved through the dictionary), operating
system, network, carrier, keywords (stop words removed) and location.
Tags are produced in one pass over the events: every rule is a Column
expression, the arrays are concatenated and ``inline`` turns them into rows.
Keyword candidates carry their word so that a single anti-join against the
stop-word table drops them; other tags carry NULL and pass through.

Profiles sum tag weights per (user, tag). The sum is a grouped aggregation
with a partial aggregate, so a hot user (a placeholder ID on millions of
rows) sends one row per task and tag across the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import tags as T
from adlens.functions.ids import has_device_id, primary_user_id
from adlens.operators.joins import lookup_join, small_side, small_sides

# Standard tag rules (besides keywords), in the order they are emitted.
STANDARD_RULES = [
    T.tags_ad_slot_type,
    T.tags_ad_slot_name,
    T.tags_channel,
    T.tags_app,
    T.tags_os,
    T.tags_network,
    T.tags_carrier,
    T.tags_location,
]


def with_dictionary_name(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``dict_appname``, the dictionary's name for the row's appid."""
    return lookup_join(events, dictionary_names(dictionary), "appid", "left")


def stop_word_keys(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words as the join key ``kw``."""
    return stop_words.select(F.col("word").alias("kw")).where(F.col("kw").isNotNull()).distinct()


def dictionary_names(dictionary: DataFrame) -> DataFrame:
    """The dictionary as ``appid, dict_appname`` for a lookup join."""
    return dictionary.select("appid", F.col("appname").alias("dict_appname"))


def _stop_words(stop_words: DataFrame) -> DataFrame:
    return small_side(stop_word_keys(stop_words))


def base_tags(extra_rules: Sequence[Column] = ()) -> Column:
    """Concatenated non-keyword tags of a row (needs ``dict_appname``)."""
    return F.concat(*[rule() for rule in STANDARD_RULES], *extra_rules)


def keyword_tag_array() -> Column:
    """Keyword candidates as tags that still carry their word in ``kw``."""
    return F.transform(
        T.keyword_candidates(),
        lambda w: F.struct(F.concat(F.lit("K"), w).alias("tag"), F.lit(1).cast("bigint").alias("weight"), w.alias("kw")),
    )


def event_tag_rows(
    events: DataFrame,
    dictionary: DataFrame,
    stop_words: DataFrame,
    keep: Sequence[str] = ("sessionid",),
    extra_rules: Sequence[Column] = (),
) -> DataFrame:
    """One row per tag of each event: ``*keep, tag, weight``.

    ``extra_rules`` are caller-supplied tag generators (Columns yielding
    ``array<struct<tag string, weight bigint>>``) added to the standard ones.
    """
    names, stops = small_sides(dictionary_names(dictionary), stop_word_keys(stop_words))
    ev = events.join(names, "appid", "left")
    plain = F.transform(
        base_tags(extra_rules),
        lambda t: F.struct(t["tag"].alias("tag"), t["weight"].alias("weight"), F.lit(None).cast("string").alias("kw")),
    )
    rows = ev.select(*keep, F.inline(F.concat(plain, keyword_tag_array())))
    return rows.join(stops, "kw", "left_anti").select(*keep, "tag", "weight")


def keyword_tag_rows(events: DataFrame, stop_words: DataFrame, keep: Sequence[str] = ("sessionid",)) -> DataFrame:
    """Keyword tags only: ``*keep, tag, weight`` with stop words removed."""
    rows = events.select(*keep, F.inline(keyword_tag_array()))
    return rows.join(_stop_words(stop_words), "kw", "left_anti").select(*keep, "tag", "weight")


def single_rule_rows(events: DataFrame, rule: Column, keep: Sequence[str] = ("sessionid",)) -> DataFrame:
    """Rows of one tag generator: ``*keep, tag, weight``."""
    return events.select(*keep, F.inline(rule))


def top_keywords(events: DataFrame, stop_words: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent usable keywords: ``word, occurrences, rank``.

    Counting is a grouped aggregation; the top-k runs as a per-partition
    top-k followed by a merge of ``k`` rows per partition.
    """
    words = events.select(F.explode(T.keyword_candidates()).alias("kw"))
    kept = words.join(_stop_words(stop_words), "kw", "left_anti")
    counts = kept.groupBy(F.col("kw").alias("word")).agg(F.count(F.lit(1)).alias("occurrences"))
    top = counts.orderBy(F.desc("occurrences"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("occurrences"), F.asc("word")))
    return top.select("word", "occurrences", rank.cast("int").alias("rank"))


def keyed_events(events: DataFrame) -> DataFrame:
    """Rows carrying a device ID, with their primary key ``user_id`` (NULL
    when every present ID is whitespace only)."""
    return events.where(has_device_id()).withColumn("user_id", primary_user_id())


def user_profiles(
    events: DataFrame,
    dictionary: DataFrame,
    stop_words: DataFrame,
    extra_rules: Sequence[Column] = (),
) -> DataFrame:
    """``user_id, tag, weight``: summed event tags per primary user key."""
    keyed = keyed_events(events).where(F.col("user_id").isNotNull())
    rows = event_tag_rows(keyed, dictionary, stop_words, keep=["user_id"], extra_rules=extra_rules)
    return rows.groupBy("user_id", "tag").agg(F.sum("weight").alias("weight"))


def top_advertiser_clickers(events: DataFrame) -> DataFrame:
    """Distinct ``user_id`` of those who clicked an ad of the advertiser with
    the most effective clicks (the smallest ID on a tie)."""
    clicks = events.where((F.col("requestmode") == 3) & (F.col("iseffective") == 1) & F.col("advertisersid").isNotNull())
    counts = clicks.groupBy("advertisersid").agg(F.count(F.lit(1)).alias("clicks"))
    best = counts.orderBy(F.desc("clicks"), "advertisersid").limit(1).select("advertisersid")
    clickers = clicks.select("advertisersid", primary_user_id().alias("user_id")).join(F.broadcast(best), "advertisersid")
    return clickers.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def profile_arrays(profiles: DataFrame, key: str = "user_id") -> DataFrame:
    """Long-form profiles to ``key, tags`` with tags sorted by tag, weight."""
    return profiles.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("tag", "weight"))).alias("tags"))


def profile_text_lines(profiles: DataFrame) -> DataFrame:
    """One ``value`` line per user: ``user,tag,weight,tag,weight,...``."""
    arrays = profile_arrays(profiles)
    pairs = F.transform("tags", lambda t: F.concat_ws(",", t["tag"], t["weight"].cast("string")))
    return arrays.select(F.concat_ws(",", F.col("user_id"), F.array_join(pairs, ",")).alias("value"))


def audience(profiles: DataFrame, segment: Sequence[str]) -> DataFrame:
    """Users holding every tag of ``segment`` with positive weight."""
    wanted = sorted(set(segment))
    hits = profiles.where(F.col("tag").isin(wanted) & (F.col("weight") > 0))
    return hits.groupBy("user_id").agg(F.count_distinct("tag").alias("n")).where(F.col("n") == len(wanted)).select(
        "user_id"
    )


def tag_reach(profiles: DataFrame) -> DataFrame:
    """Per tag: distinct users holding it and their total weight."""
    return profiles.groupBy("tag").agg(
        F.count_distinct("user_id").alias("users"), F.sum("weight").alias("weight")
    )


def top_tags_per_user(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Each user's ``k`` heaviest tags, ties by tag; ``user_id, rank, tag, weight``.

    The rank filter is planned as a window group limit, which keeps only
    ``k`` rows per user on each task before the shuffle.
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("weight"), F.asc("tag"))
    ranked = profiles.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("user_id", F.col("rank").cast("int").alias("rank"), "tag", "weight")
