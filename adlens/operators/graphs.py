"""Measures of a graph's vertices: influence, and how tightly their neighbours are linked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.identity import row_ids
from adlens.session import remove_own_folder, work_folder, write_and_reload


def influence(vertices: DataFrame, links: DataFrame, damping: float = 0.85, error: float = 1e-6, steps: int = 4) -> DataFrame:
    """``id, influence`` of every vertex (``id``, NULL and repeats left out) of an undirected graph (``src, dst``).

    A vertex shares ``damping`` of its influence equally among its neighbours, or among all vertices if it has
    none, and all vertices share the rest; influences sum to 1. Repeated links count once, self-links not at all.

    Vertices without neighbours all have one influence, which follows from their number. The others' is found in
    rounds. As links go both ways, the rounds' errors can be made to cancel (Chebyshev acceleration), which takes
    a third of the rounds that plain repetition does. Each ``steps`` rounds are written as a table; they end when
    no influence moves by more than the share ``error``.
    """
    folder = work_folder(vertices.sparkSession, "influence")
    both = links.where("src <> dst").select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("l"))
    both = write_and_reload(both.select("l.*").distinct(), f"{folder}/links")
    ids = vertices.select("id").where("id is not null").distinct()
    ids = ids.join(both.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("n")), "id", "left")
    ids = write_and_reload(ids, f"{folder}/vertices")
    total, alone = ids.agg(F.count("*"), F.count_if(F.col("n").isNull())).first()
    base = (1 - damping) / (total - damping * alone) if total else 0.0  # what every vertex gets from all others together
    state = ids.where("n is not null").select("id", "n", F.lit(1 / max(total, 1)).alias("now"), F.lit(0.0).alias("before"))
    weight, done = 1.0, alone == total
    for step in range(1, 1000):
        if done:
            break
        shares = both.join(state.select(F.col("id").alias("src"), (F.col("now") / F.col("n")).alias("share")), "src")
        received = shares.groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("received"))
        after = F.lit(weight) * (F.lit(base) + damping * F.col("received") - F.col("before")) + F.col("before")
        state = state.join(received, "id").select("id", "n", after.alias("now"), F.col("now").alias("before"))
        weight = 2 / (2 - damping**2) if step == 1 else 1 / (1 - damping**2 * weight / 4)
        if step % steps == 0:
            state = write_and_reload(state, f"{folder}/round={step}")
            done = state.agg(F.max(F.abs(F.col("now") / F.col("before") - 1))).first()[0] <= error
            if step > steps:
                remove_own_folder(vertices.sparkSession, f"{folder}/round={step - steps}")
    return ids.join(state.select("id", "now"), "id", "left").select("id", F.coalesce("now", F.lit(base)).alias("influence"))


def linked_id_pairs(events: DataFrame) -> DataFrame:
    """``a, b`` (``a < b``): the distinct pairs of device IDs that share a log row. A row has at most 15 IDs."""
    one = row_ids(events, keep=()).distinct().select(F.explode("user_ids").alias("a"), "user_ids")
    return one.select("a", F.explode("user_ids").alias("b")).where("a < b").distinct()


def neighbour_closeness(pairs: DataFrame) -> DataFrame:
    """``id, linked_ids, triangles, closeness`` of each vertex with two neighbours or more: how many it has, how
    many pairs of them are linked (``triangles``), and which share of all their pairs that is.

    Each triangle is found once, from its corner with the fewest neighbours. Seen from there a vertex has few
    others to pair up, however many neighbours it has: a hub's links all start at the other end.
    """
    folder = work_folder(pairs.sparkSession, "closeness")
    pairs = write_and_reload(pairs, f"{folder}/pairs")
    degrees = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("linked_ids"))
    degrees = write_and_reload(degrees, f"{folder}/degrees")
    a, b = (degrees.select(F.col("id").alias(end), F.struct("linked_ids", "id").alias(f"{end}_rank")) for end in ("a", "b"))
    ranked = pairs.join(a, "a").join(b, "b").select(F.least("a_rank", "b_rank").alias("low"), F.greatest("a_rank", "b_rank").alias("high"))
    ranked = write_and_reload(ranked.select(F.col("low.id").alias("low"), F.col("high.id").alias("high")), f"{folder}/ranked")
    corners = ranked.join(ranked.select("low", F.col("high").alias("other")), "low").where("high < other")
    closed = corners.join(pairs.select(F.col("a").alias("high"), F.col("b").alias("other")), ["high", "other"])
    triangles = closed.select(F.explode(F.array("low", "high", "other")).alias("id")).groupBy("id").agg(F.count("*").alias("triangles"))
    found = degrees.where("linked_ids >= 2").join(triangles, "id", "left").withColumn("triangles", F.coalesce("triangles", F.lit(0)).cast("long"))
    return found.select("id", "linked_ids", "triangles", (F.col("triangles") / (F.col("linked_ids") * (F.col("linked_ids") - 1) / 2)).alias("closeness"))
