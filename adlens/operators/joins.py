"""Lookup joins against reference tables.

Reference tables (app dictionary, stop words, district dictionary) are of
fixed size at full scale, but nothing proves that about a given input. A
side is broadcast only after a bounded count shows it has at most
``max_rows`` rows; otherwise the join is left to the planner, where adaptive
execution picks a sort-merge join and splits skewed partitions (one app can
hold a tenth of all events).

Why decide before planning instead of leaving it to adaptive execution's
runtime conversion: that conversion happens after both sides' shuffle stages
have run, so the event side would already have been shuffled in full. A
broadcast planned up front never shuffles the events. The check reads at
most ``max_rows + 1`` rows per task of the lookup side, never the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table broadcast to every task (rows).
BROADCAST_MAX_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Bounded check: reads at most ``max_rows + 1`` rows of ``df``."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if its size is proven small, else as is."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def small_sides(*dfs: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> list[DataFrame]:
    """``small_side`` for several lookups, with one job for all the checks:
    each lookup contributes at most ``max_rows + 1`` rows to one count."""
    limited = [df.select(F.lit(i).alias("lookup")).limit(max_rows + 1) for i, df in enumerate(dfs)]
    union = limited[0]
    for part in limited[1:]:
        union = union.unionByName(part)
    counts = {r["lookup"]: r["n"] for r in union.groupBy("lookup").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [F.broadcast(df) if counts.get(i, 0) <= max_rows else df for i, df in enumerate(dfs)]


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a large table to a lookup table, broadcasting it when proven small."""
    return big.join(small_side(lookup, max_rows), on, how)


def upsert_lookup(existing: DataFrame, updates: DataFrame, key: str | list[str]) -> DataFrame:
    """Every update, plus each existing row whose key no update has.

    One full outer join on the key reads each side once, so an expensive
    ``updates`` plan is computed a single time. Both sides must be unique on
    the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in updates.columns if c not in keys]
    marker = "_upsert_new"
    new = updates.withColumn(marker, F.lit(True))
    joined = existing.alias("old").join(new.alias("new"), keys, "full_outer")
    picked = [
        F.when(F.col(f"new.{marker}"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in values
    ]
    return joined.select(*keys, *picked)
