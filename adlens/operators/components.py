"""Connected components of an undirected graph, as DataFrame rounds.

The alternating large-star / small-star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014). Edges are kept
as pairs ``(a, b)`` with ``a < b``. Each round is two grouped minima and two
joins; no step emits all pairs of a neighbourhood, so a hub vertex (a
placeholder ID shared by a third of all rows) costs one row per edge.
Minima are grouped aggregations with partial aggregates. Both sides of the
joins are shuffled, so adaptive skew-join handling splits a hub's edges.

The edges after each of the two steps are written as a Parquet table in a
fresh folder under the cluster's ``spark.checkpoint.dir`` and read back, which
cuts the lineage (a lost executor's work is recomputed from the last step
only); folders are removed once nothing reads them. Every step is materialized because
the next one reads it twice (the edges and their minima): left unwritten, each
step would repeat the joins of those before it.

A component is finished, exactly, when its edges form a star centred on its
minimum: every vertex has at most one smaller neighbour, and no vertex with a
smaller neighbour has a larger one. Finished components are set aside after
each round, so later rounds only read and shuffle what still changes; most
components of an identity graph are finished after the first. Reaching the
round limit raises rather than returning partial labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import remove_own_folder, work_folder, write_and_reload

MAX_ROUNDS = 60


def _normalise(edges: DataFrame) -> DataFrame:
    a, b = F.col("src"), F.col("dst")
    return (
        edges.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
    )


def _min_smaller_neighbour(e: DataFrame) -> DataFrame:
    """For every vertex with a smaller neighbour: ``node, m`` (that minimum).

    The minima come out partitioned by ``node``. They are dealt out anew by another key, so that the
    join that follows shuffles both of its sides: adaptive execution only splits a hub's edges over
    several tasks when it is free to repeat the other side's partition.
    """
    return e.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("m")).repartition(F.xxhash64("node"))


def _large_star(e: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to the minimum of its closed
    neighbourhood (which is its smallest smaller neighbour, or itself)."""
    mins = _min_smaller_neighbour(e)
    joined = e.join(mins, e["a"] == mins["node"], "left")
    centre = F.coalesce(F.col("m"), F.col("a"))
    # Repeated pairs are harmless to the small-star step, which deduplicates.
    return joined.select(centre.alias("a"), F.col("b"))


def _small_star(e: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them."""
    mins = _min_smaller_neighbour(e)
    joined = e.join(mins, e["b"] == mins["node"], "inner")
    # The edge to the smallest neighbour stays; every other one gives way to an edge between the two.
    return joined.select(F.col("m").alias("a"), F.when(F.col("a") == F.col("m"), F.col("b")).otherwise(F.col("a")).alias("b")).distinct()


def _misplaced(e: DataFrame) -> DataFrame:
    """``node``: the vertices that have several smaller neighbours, or smaller and larger ones. A component
    without any is a star centred on its minimum."""
    parent = F.struct(F.col("a").alias("node"), F.lit(0).alias("as_child"))
    child = F.struct(F.col("b").alias("node"), F.lit(1).alias("as_child"))
    roles = e.select(F.inline(F.array(parent, child)))
    per_vertex = roles.groupBy("node").agg(F.sum("as_child").alias("parents"), F.count(F.lit(1)).alias("edges"))
    return per_vertex.where((F.col("parents") > 1) | ((F.col("parents") == 1) & (F.col("edges") > 1))).select("node")


def _unfinished_centres(e: DataFrame, misplaced: DataFrame) -> DataFrame:
    """``a``: the smaller end of every edge whose component is not a star yet."""
    above = e.join(misplaced, e["b"] == misplaced["node"]).select("a")
    return above.unionByName(misplaced.select(F.col("node").alias("a"))).distinct()


def connected_components(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """``id, component``: each vertex with its component's smallest vertex.

    ``edges`` has columns ``src, dst`` (undirected; self-loops and repeats
    change nothing). ``vertices`` (column ``id``) adds isolated vertices; by
    default the vertices are the edge endpoints.
    """
    spark = edges.sparkSession
    folder = work_folder(spark, "components")
    finished = []
    e = write_and_reload(_normalise(edges), f"{folder}/open=0")
    for n in range(1, max_rounds + 1):
        large = write_and_reload(_large_star(e), f"{folder}/large={n}")
        e = write_and_reload(_small_star(large), f"{folder}/round={n}")
        remove_own_folder(spark, f"{folder}/large={n}")
        remove_own_folder(spark, f"{folder}/open={n - 1}")
        misplaced = write_and_reload(_misplaced(e), f"{folder}/misplaced={n}")
        if misplaced.isEmpty():
            break
        centres = write_and_reload(_unfinished_centres(e, misplaced), f"{folder}/centres={n}")
        remove_own_folder(spark, f"{folder}/misplaced={n}")
        finished.append(e.join(centres, "a", "left_anti"))
        e = write_and_reload(e.join(centres, "a", "left_semi"), f"{folder}/open={n}")
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    for stars in finished:
        e = e.unionByName(stars)
    if vertices is None:
        vertices = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    ids = vertices.select("id").where(F.col("id").isNotNull()).distinct()
    parents = e.select(F.col("b").alias("id"), F.col("a").alias("component"))
    labels = ids.join(parents, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    # Callers join the labels more than once; write them once.
    labels = write_and_reload(labels, f"{folder}/labels")
    for done in range(1, n + 1):
        remove_own_folder(spark, f"{folder}/round={done}")
        remove_own_folder(spark, f"{folder}/centres={done}")
    return labels
