"""Groups of near-duplicate documents: minima of many universal hashes, banding, verification of
signatures and of full shingle sets, connected components.

1. Each text becomes its set of five-word shingles, and the set its signature: the minima of
   ``HASHES`` universal hashes. ``BANDS`` bands of ``HASHES / BANDS`` minima make the bucket keys.
2. Texts with equal sets are one class, named by its smallest id; only that one goes on. So exact
   copies cost one grouped minimum, however many there are.
3. Buckets with the same members count once. The members of a bucket meet in cells of bounded size,
   each with the bucket's smallest member. A cell is searched breadth-first for linked texts:
   signatures rule most pairs out, full sets decide the others. It returns one link for each text it
   connects, never all pairs.
4. For buckets of several cells a second pass compares the members that are still apart from the
   smallest member's group with all other members, again cell by cell, so no link is lost.
5. Alternating large-star and small-star rounds join the links into groups.

With 100 hashes in 20 bands, two texts of similarity 0.85 share no bucket with a chance of 1 in
100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.shingles import shingle_hashes, shingle_sets
from adlens.llm.words import NOT_SPACE, blocks, mix
from adlens.operators.components import connected_components
from adlens.session import work_folder, write_and_reload

HASHES, BANDS = 100, 20
_RNG = np.random.default_rng(85)
_FACTORS = _RNG.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RNG.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_BAND_FACTORS = _RNG.integers(0, 1 << 63, (BANDS, HASHES // BANDS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

CELL_TEXTS, CELL_SHINGLES = 4096, 2_000_000


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``HASHES`` minima for each run of shingle hashes that begins at ``starts`` (no run is empty)."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(short * a + b, starts) for a, b in zip(_FACTORS, _SHIFTS, strict=True)], axis=1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, to, words in blocks(batch.column(1), NOT_SPACE, lower=True):
            hashes, begins = shingle_hashes(words)
            runs = list(zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True))
            sets = [np.unique(hashes[a:b]) for a, b in runs]
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            keys = np.zeros((to - row, BANDS), np.int64)
            prints = np.zeros((2, to - row), np.int64)
            if len(full):
                minima = signatures(hashes, begins[:-1][full]).reshape(len(full), BANDS, -1)
                keys[full] = mix((minima * _BAND_FACTORS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                distinct, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
                prints[0, full] = np.add.reduceat(distinct, starts).view(np.int64)
                prints[1, full] = np.add.reduceat(mix(distinct), starts).view(np.int64)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.ravel()))
            columns = [batch.column(0).slice(row, to - row), pa.array(sizes.astype(np.int64)), pa.array(prints[0]), pa.array(prints[1]), bands]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "print_a", "print_b", "bands"])


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of some non-empty shingle sets the position of the first one it is connected with.

    Two sets are linked if ``100 * shared >= percent * together``. The search goes breadth-first and
    only ever compares with sets that no group has taken yet.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    flat = np.concatenate(sets)
    minima = signatures(flat, starts)
    codes = np.unique(flat, return_inverse=True)[1]
    # Five standard deviations below the similarity asked for.
    least = percent / 100 - 5 * np.sqrt(percent / 100 * (1 - percent / 100) / HASHES)
    marked = np.zeros(codes.max() + 1, bool)
    group = np.full(len(sets), -1)
    left = np.arange(len(sets))
    while len(left):
        first, queue = left[0], [left[0]]
        group[first], left = first, left[1:]
        while queue and len(left):
            one = queue.pop()
            own = codes[starts[one] : starts[one] + sizes[one]]
            likely = (100 * np.minimum(sizes[left], sizes[one]) >= percent * np.maximum(sizes[left], sizes[one])) & ((minima[left] == minima[one]).mean(axis=1) >= least)
            marked[own] = True
            taken = [i for i in np.flatnonzero(likely).tolist() if 100 * (n := np.count_nonzero(marked[codes[starts[left[i]] : starts[left[i]] + sizes[left[i]]]])) >= percent * (sizes[left[i]] + len(own) - n)]
            marked[own] = False
            group[left[taken]] = first
            queue += left[taken].tolist()
            left = np.delete(left, taken)
    return group


def _confirmed_links(docs: DataFrame, cells: DataFrame, percent: int) -> DataFrame:
    """``src, dst``: links between texts that share a cell. ``cells`` has ``bucket, cell, id``."""

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table["id"].combine_chunks()
        group = linked_groups(shingle_sets(table["text"].combine_chunks()), percent)
        joined = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"src": ids.take(pa.array(group[joined])), "dst": ids.take(pa.array(joined))})

    kind = docs.schema["id"].dataType.simpleString()
    # The ids in cells grow with the corpus, so they are never broadcast, at no size.
    return cells.hint("merge").join(docs, "id").groupBy("bucket", "cell").applyInArrow(links, f"src {kind}, dst {kind}")


def _cell(n_cells: str) -> F.Column:
    return F.pmod(F.xxhash64("id"), F.col(n_cells))


def near_duplicate_groups(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text", cell_texts: int = CELL_TEXTS) -> DataFrame:
    """One row per row of ``docs`` with an id: the id, ``n_shingles``, ``component_id`` (the smallest
    id of its group) and ``kept`` (whether it is that one).

    Documents are linked if ``100 * intersection >= percent * union`` of their shingle sets; groups
    follow links of links. NULL texts and texts without words have no shingles and are alone. Rows
    without an id are left out. Repeated rows are returned each; rows that share an id are one
    document and connect their texts' groups. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "near-duplicates")
    docs = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    features = write_and_reload(docs.mapInArrow(_features, f"id {kind}, n_shingles long, print_a long, print_b long, bands array<long>"), f"{folder}/features")
    with_words = features.where("n_shingles > 0")

    same = ["n_shingles", "print_a", "print_b"]
    first = with_words.groupBy(*same).agg(F.min("id").alias("class"))
    # Dealt out by another key, so that the join shuffles both sides and can split a hot class.
    first = first.repartition(F.xxhash64("class"))
    classes = write_and_reload(with_words.select("id", *same).join(first, same).select("id", "n_shingles", "class"), f"{folder}/classes")

    members = with_words.join(classes.where("id = class").select("id").distinct(), "id", "left_semi").select("id", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.min("id").alias("smallest"), F.sum(F.xxhash64("id") % (1 << 40)).alias("who"))
        .where("n > 1")
        .groupBy("n", "shingles", "smallest", "who")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "smallest", F.ceil(F.greatest(F.col("n") / cell_texts, F.col("shingles") / CELL_SHINGLES)).alias("n_cells"))
    )
    joined = members.select("id", "bucket").join(buckets.repartition(F.xxhash64("bucket")), "bucket")
    members = write_and_reload(joined, f"{folder}/members")
    # The smallest member goes to every cell of its bucket.
    cells = members.withColumn("cell", F.explode(F.when(F.col("id") == F.col("smallest"), F.sequence(F.lit(0).cast("long"), F.col("n_cells") - 1)).otherwise(F.array(_cell("n_cells")))))
    links = write_and_reload(_confirmed_links(docs, cells.select("bucket", "cell", "id").distinct(), percent), f"{folder}/links")

    large = members.where("n_cells > 1")
    if not large.isEmpty():
        groups = connected_components(links, large.select("id"))
        placed = large.join(groups, "id")
        main = groups.select(F.col("id").alias("smallest"), F.col("component").alias("main"))
        placed = placed.join(main, "smallest")
        apart = placed.where("component != main")
        n_apart = apart.groupBy("bucket").agg(F.ceil(F.count("*") / cell_texts).alias("n_apart"))
        across = lambda own, other: F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col(other) - 1), lambda i: F.struct(_cell(own).alias("x"), i.alias("y"))))
        rows = apart.join(n_apart, "bucket").select("bucket", "id", across("n_apart", "n_cells").alias("at")).select("bucket", F.concat_ws("x", "at.x", "at.y").alias("cell"), "id")
        others = placed.join(n_apart, "bucket").select("bucket", "id", across("n_cells", "n_apart").alias("at")).select("bucket", F.concat_ws("x", "at.y", "at.x").alias("cell"), "id")
        more = _confirmed_links(docs, rows.union(others).distinct(), percent)
        links = links.union(write_and_reload(more, f"{folder}/more-links"))

    one_id = classes.groupBy("id").agg(F.min("class").alias("src"), F.collect_set("class").alias("all")).where(F.size("all") > 1)
    links = links.union(one_id.select("src", F.explode("all").alias("dst")))
    groups = connected_components(links).select(F.col("id").alias("class"), F.col("component"))
    grouped = classes.join(groups, "class", "left").select("id", "n_shingles", F.coalesce("component", "class").alias("component_id"))
    alone = features.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.union(alone).select(F.col("id").alias(id_column), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def keep_one_of_each_group(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with only the document of smallest id of each group of near-duplicates.

    Of rows that share an id one stays; rows without an id stay. All columns are kept.
    """
    groups = near_duplicate_groups(docs, percent, id_column, text_column)
    ids = groups.groupBy(id_column).agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n"))
    ids = write_and_reload(ids.where("n > 1 or not kept"), f"{work_folder(docs.sparkSession, 'near-duplicates')}/ids")
    # These ids grow with the corpus, so they are never broadcast, at no size.
    single = docs.join(ids.select(id_column).hint("merge"), id_column, "left_anti")
    repeated = docs.join(ids.where("kept").select(id_column), id_column, "left_semi").dropDuplicates([id_column])
    return single.union(repeated).select(docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), percent=85)
