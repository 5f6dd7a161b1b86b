"""Mix sources to target weights by fitting each source's documents to a budget of words.

Every source has a target in words. Whole repeats of the source come first; what remains is a
subset-sum problem over its documents. Documents of one length are alike for it, so it is solved on
counts by exact length: most of the budget is shared out in proportion to the counts, and a
bounded-knapsack dynamic programme picks the lengths that fill the rest. Seeded hashes then decide
which documents of each length are taken.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.session import work_folder, write_and_reload

#: The dynamic programme runs over budgets of about this size; what lies above is shared out before.
REST = 1 << 16
#: Documents of one source and length are ranked in this many parts.
PARTS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, target`` for ``sizes`` (``source, size``).

    The sources, by code point with NULL last, take ``weights`` in turn. Together they get ``share``
    times all words by weight; none gets over ``most`` times its own, and what it leaves is shared by
    the others in the same way. With sources in the order in which they reach their limit, the first
    whose part fits in gives the words per weight of all that follow.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))).withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything, before = Window.partitionBy(), order.rowsBetween(Window.unboundedPreceding, -1)
    rest = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = rest / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    totals = totals.withColumn("level", level).withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
    target = F.when(F.col("level").isNull(), F.col("limit")).otherwise(F.least("limit", F.col("level") * F.col("weight")))
    return totals.select("source", "source_size", target.alias("target"))


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near to ``budget`` as
    they can without exceeding it. ``lengths`` are positive and distinct."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    # Something is left for the exact part to choose with.
    even = max(0, budget - 2 * int(lengths.max()))
    taken = np.array([int(c) * even // total for c in counts.tolist()], np.int64)
    budget -= int((lengths * taken).sum())
    for i in np.argsort(-lengths):
        if budget <= REST:
            break
        more = min(1, int(counts[i] - taken[i]), budget // int(lengths[i]))
        taken[i] += more
        budget -= more * int(lengths[i])
    # Bit s of ``reach`` says whether s words can be filled; ``steps`` lets the choice be traced back.
    reach, inside, steps = 1, (1 << (budget + 1)) - 1, []
    for i in np.argsort(lengths):
        length, left = int(lengths[i]), int(counts[i] - taken[i])
        left, part = min(left, budget // length), 1
        while left and not reach >> budget:
            part = min(part, left)
            steps.append((i, part, reach))
            reach |= reach << (part * length) & inside
            left, part = left - part, part * 2
        if reach >> budget or length > budget:
            break
    at = reach.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += part
            at -= part * int(lengths[i])
    return taken


def _fit_source(group: pd.DataFrame) -> pd.DataFrame:
    size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
    repeats = int(target // size)
    taken = fill(group["size"].to_numpy(np.int64), group["n"].to_numpy(np.int64), round(target - repeats * size))
    return pd.DataFrame({"source_key": group["source_key"], "size": group["size"], "repeats": repeats, "extra": taken})


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 7, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per row of ``docs``: its id, ``size`` (words), its source's ``source_size`` and
    ``target``, ``copies`` (how often the mix takes it) and ``taken`` (words so taken).

    NULL and empty texts have no words; they are in the mix once and add nothing. NULL sources are one
    source, NULL ids are allowed. Repeated rows count each and may differ in ``copies`` by one. Equal input and seed
    give equal results. Other columns are not read.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count(F.col(text_column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    source = F.col(source_column).cast("string")
    sizes = docs.select(F.col(id_column).alias("id"), source.alias("source"), words.alias("size"))
    order = F.xxhash64(F.lit(seed), F.col("id"))
    sizes = sizes.withColumn("source_key", F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("s"), "source"))).withColumn("part", F.pmod(order, F.lit(PARTS)))
    sizes = write_and_reload(sizes, f"{work_folder(spark, 'mixing')}/sizes")
    targets = source_targets(sizes, weights, share, most).withColumn("source_key", F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("s"), "source"))).drop("source")

    cells = sizes.groupBy("source_key", "size", "part").agg(F.count("*").alias("n"))
    lengths = cells.where("size > 0").groupBy("source_key", "size").agg(F.sum("n").alias("n")).join(targets, "source_key")
    fits = lengths.groupBy("source_key").applyInPandas(_fit_source, "source_key string, size long, repeats int, extra long")
    earlier = Window.partitionBy("source_key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(fits, ["source_key", "size"], "left")
    cells = cells.select("source_key", "size", "part", F.coalesce("repeats", F.lit(1)).alias("repeats"), (F.coalesce("extra", F.lit(0)) - F.col("before")).alias("quota"))

    rank = F.row_number().over(Window.partitionBy("source_key", "size", "part").orderBy(order, "id"))
    chosen = sizes.withColumn("rank", rank).join(cells, ["source_key", "size", "part"]).join(targets, "source_key")
    copies = F.col("repeats") + (F.col("rank") <= F.col("quota")).cast("int")
    return chosen.select(F.col("id").alias(id_column), "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def take_mix(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` with every row as often as the mix takes it (``options`` are those of ``mix_sources``).

    Rows that share an id, or have none, are taken alike, as often as the least taken of them.
    """
    copies = mix_sources(docs, id_column=id_column, **options).groupBy(F.col(id_column).alias("_taken_id")).agg(F.min("copies").alias("_copies"))
    # As many ids as documents: never broadcast, at no size.
    joined = docs.join(copies.hint("merge"), docs[id_column].eqNullSafe(F.col("_taken_id")))
    return joined.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*[docs[c] for c in docs.columns])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents' sources at weights 5, 2, 1 to one and a half times their words."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
