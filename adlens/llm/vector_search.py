"""Nearest neighbours by inner product with vantage-point trees, one tree for each shard of vectors.

In a shard, one more coordinate brings all vectors to the length of the longest. The nearest vector by
distance is then the one with the largest inner product, and the triangle inequality holds. A tree
splits the vectors at median distances from vantage points; for a whole block of queries at once, the
distances to the vantage points bound how near each leaf can be. A leaf is left out once ``factor``
times its bound exceeds the distance of the worst neighbour found so far: factor 1 never misses a
neighbour, larger factors look at fewer leaves.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from math import sumprod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.session import work_folder, write_and_reload

LEAF = 128
SHARD_ROWS, BLOCK_QUERIES = 16_384, 4_096
#: Relative error allowed to matrix products, and how many candidates may wait for their exact products.
ROUNDING, OPEN_PAIRS = 1e-12, 1 << 21


class VantageTree:
    """A tree over distinct vectors. Equal vectors are stored once, with their ``copies`` smallest ids:
    as ties go to smaller ids, the others can never be among as many nearest."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, copies: int):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(axis=1)])
        group = np.cumsum(new) - 1
        fresh = new | np.concatenate([[True], ids[1:] != ids[:-1]])  # a repeated row counts once
        ids, group = ids[fresh], group[fresh]
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        kept = np.arange(len(ids)) - starts[group] < copies
        self.ids, group = ids[kept], group[kept]
        vectors = vectors[new]
        lengths = np.linalg.norm(vectors, axis=1)
        self.radius = lengths.max()
        points = np.column_stack([vectors, np.sqrt(np.maximum(self.radius**2 - lengths**2, 0))])
        self.centres: list[np.ndarray] = []
        self.splits: list[tuple] = []  # (node, centre, least, most) of each child in turn
        self.leaves: list[tuple[int, int, int]] = []
        members, nodes, at, done = [], [(0, np.arange(len(points)))], 1, 0
        while nodes:
            node, rows = nodes.pop()
            if len(rows) <= LEAF:
                self.leaves.append((node, done, done + len(rows)))
                members.append(rows)
                done += len(rows)
                continue
            # The member farthest from the middle tells the others apart best.
            centre = points[rows[np.argmax(((points[rows] - points[rows].mean(axis=0)) ** 2).sum(axis=1))]]
            distance = np.sqrt(((points[rows] - centre) ** 2).sum(axis=1))
            order = np.argsort(distance, kind="stable")
            for half in np.array_split(order, 2):
                self.splits.append((node, at, len(self.centres), distance[half[0]], distance[half[-1]]))
                nodes.append((at, rows[half]))
                at += 1
            self.centres.append(centre)
        self.n_nodes, members = at, np.concatenate(members)
        self.vectors = vectors[members]
        counts = np.bincount(group)
        self.first = (np.cumsum(counts) - counts)[members]
        self.counts = counts[members]

    def _bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and leaf a distance that no vector of the leaf is nearer than."""
        bounds = np.zeros((self.n_nodes, len(queries)))
        if self.centres:
            centres = np.stack(self.centres)
            distance = np.sqrt(np.maximum(2 * self.radius**2 - 2 * centres[:, :-1] @ queries.T, 0))
            for node, child, centre, least, most in self.splits:
                bounds[child] = np.maximum(bounds[node], np.maximum(distance[centre] - most, least - distance[centre]))
        return bounds[[node for node, _, _ in self.leaves]].T

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(position of the query, id, inner product)`` of each query's ``k`` nearest, its own id left out.

        Matrix products find the candidates. Their rounding must not decide between equals, so all that come
        within it of the last place stay until their inner products are known exactly.
        """
        scaled = queries * (self.radius / np.linalg.norm(queries, axis=1))[:, None]
        bounds = self._bounds(scaled)
        wanted = min(k + 1, len(self.vectors))
        best = np.full((len(queries), wanted), -np.inf)
        slack = ROUNDING * self.radius**2
        nearest = np.argmin(bounds, axis=1)
        settled, open_pairs, n_open = self._settle(ids, queries, [], k), [], 0
        for first in (True, False):
            for leaf, (_, a, b) in enumerate(self.leaves):
                if first:
                    rows = np.flatnonzero(nearest == leaf)
                else:
                    worst = np.sqrt(np.maximum(2 * self.radius**2 - 2 * best.min(axis=1), 0))
                    # Distances near 0 carry the square root of the rounding of their squares.
                    rows = np.flatnonzero((nearest != leaf) & (factor * bounds[:, leaf] <= worst + np.sqrt(ROUNDING) * self.radius))
                if len(rows):
                    scores = scaled[rows] @ self.vectors[a:b].T
                    best[rows] = -np.partition(-np.concatenate([best[rows], scores], axis=1), wanted - 1, axis=1)[:, :wanted]
                    row, column = np.nonzero(scores >= best[rows].min(axis=1)[:, None] - slack)
                    open_pairs.append((rows[row], a + column, scores[row, column]))
                    n_open += len(row)
                    if n_open > OPEN_PAIRS:
                        settled = self._merge(settled, self._settle(ids, queries, self._near(open_pairs, best, slack), k), k)
                        open_pairs, n_open = [], 0
        return self._merge(settled, self._settle(ids, queries, self._near(open_pairs, best, slack), k), k)

    @staticmethod
    def _near(pairs: list[tuple], best: np.ndarray, slack: float) -> list[tuple[int, int]]:
        """The pairs of query and vector that can still be among the nearest."""
        if not pairs:
            return []
        query, place, score = (np.concatenate(part) for part in zip(*pairs, strict=True))
        kept = score >= best.min(axis=1)[query] - slack
        return list(zip(query[kept].tolist(), place[kept].tolist(), strict=True))

    def _settle(self, ids: np.ndarray, queries: np.ndarray, pairs: list[tuple[int, int]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` nearest of each query among ``pairs``, by exact inner products rounded once."""
        asked = {q: queries[q].tolist() for q in {q for q, _ in pairs}}
        stored = {p: self.vectors[p].tolist() for p in {p for _, p in pairs}}
        exact = np.array([sumprod(asked[q], stored[p]) for q, p in pairs], np.float64)
        query, place = np.array(pairs, np.int64).reshape(-1, 2).T
        counts = self.counts[place]
        query, exact = np.repeat(query, counts), np.repeat(exact, counts)
        nth = np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts)
        near = self.ids[np.repeat(self.first[place], counts) + nth]
        other = near != ids[query]
        return self._merge((query[other], near[other], exact[other]), None, k)

    @staticmethod
    def _merge(some: tuple, more: tuple | None, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, near, exact = some if more is None else (np.concatenate(part) for part in zip(some, more, strict=True))
        order = np.lexsort((near, -exact, query))
        query, near, exact = query[order], near[order], exact[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[kept], near[kept], exact[kept]


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    return table["id"].to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def nearest_vectors(vectors: DataFrame, is_query: F.Column, k: int = 20, factor: float = 2.0, shard_rows: int = SHARD_ROWS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row that ``is_query`` selects, its ``k`` nearest
    other rows by inner product, ties to smaller ids.

    Rows without an id and vectors that are NULL, empty, zero or hold NULL or non-finite numbers take
    no part. Only vectors of one length are compared. Repeated rows count once; further columns of
    ``vectors``, whatever their names, are not read. Ids are integers.
    """
    spark = vectors.sparkSession
    folder = work_folder(spark, "vector-search")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is larger than infinity
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).withColumn("length", F.size("vector"))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    n_shards, n_blocks = -(-max(n_rows, 1) // shard_rows), -(-max(n_queries, 1) // BLOCK_QUERIES)

    def tree(table: pa.Table) -> pa.Table:
        packed = pickle.dumps(VantageTree(*_arrays(table), copies=k + 1))
        return pa.table({"length": table["length"][:1], "shard": table["shard"][:1], "tree": pa.array([packed], pa.binary())})

    def pack(table: pa.Table) -> pa.Table:
        return pa.table({"length": table["length"][:1], "queries": pa.array([pickle.dumps(_arrays(table))], pa.binary())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, queries in zip(batch.column(0), batch.column(1), strict=True):
                ids, block = pickle.loads(queries.as_buffer())
                query, near, score = pickle.loads(packed.as_buffer()).search(ids, block, k, factor)
                yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(near), pa.array(score)], ["query_id", "vec_id", "score"])

    hashed = F.xxhash64("id")
    shards = rows.withColumn("shard", F.pmod(hashed, F.lit(n_shards)).cast("int")).groupBy("length", "shard").applyInArrow(tree, "length int, shard int, tree binary")
    shards = write_and_reload(shards, f"{folder}/trees")
    blocks = rows.where("asks").withColumn("block", F.pmod(hashed, F.lit(n_blocks)).cast("int")).groupBy("length", "block").applyInArrow(pack, "length int, queries binary")
    # The stated queries go to every shard in blocks: one row for each block and shard.
    blocks = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
    found = shards.join(blocks, ["length", "shard"]).select("tree", "queries").mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
