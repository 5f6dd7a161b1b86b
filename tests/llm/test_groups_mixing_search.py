from __future__ import annotations

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import vector_search
from adlens.llm.mixing import fill, mix_sources, take_mix
from adlens.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups
from adlens.llm.vector_search import nearest_vectors


def made_up_copies() -> list[tuple[int, str | None]]:
    """Texts made up for the test: families of near copies, exact copies, short and empty texts."""
    choose = random.Random(3)
    word = lambda: "".join(choose.choice("abcdefgh") for _ in range(4))
    rows: list[str | None] = [None, "", " ", "one two", "ONE  two", "one two three", "a b c d e"]
    for _ in range(6):
        base = [word() for _ in range(120)]
        for edits in (0, 0, 1, 1, 2, 3, 4, 6):
            text = list(base)
            for _ in range(edits):
                text[choose.randrange(len(text))] = word()
            rows.append(" ".join(text))
    return list(enumerate(rows))


def brute_force(rows, percent):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words)} if 0 < len(words) < 5 else {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    sets, parent = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    return {(i, len(s), top(i), top(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("cell_texts", [4096, 3])
def test_near_duplicates_match_brute_force(spark, cell_texts):
    rows = made_up_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("clash"))
    assert {tuple(r) for r in near_duplicate_groups(docs, 85, cell_texts=cell_texts).collect()} == brute_force(rows, 85)


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e f"), (2, "A b c d e f"), (3, "x"), (3, "x"), (None, "x"), (4, None)]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4]


def test_budget_is_filled_as_well_as_possible():
    rng = np.random.default_rng(1)
    for _ in range(60):
        lengths = rng.choice(np.arange(1, 30), 5, replace=False)
        counts = rng.integers(1, 4, 5)
        budget = int(rng.integers(0, (lengths * counts).sum() + 5))
        taken = fill(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and (lengths * taken).sum() <= budget
    assert (fill(np.array([3, 5]), np.array([10, 10]), 44) * [3, 5]).sum() == 44


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, " ".join(["w"] * (i % 9)) or None, None if i % 4 == 3 else f"s{i % 4}") for i in range(400)] + [(None, "w", "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs)
    totals = mixed.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    for row in totals.collect():
        assert abs(row.taken - row.target) <= 3
    assert mixed.where("taken > 2 * size").isEmpty()
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(docs).collect()))
    assert take_mix(docs).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("decimals", [15, 1, 0])
def test_nearest_vectors_match_brute_force(spark, decimals):
    """Coarsely rounded vectors give many equal inner products of different vectors."""
    vectors = np.random.default_rng(2).standard_normal((600, 8)).round(decimals)
    vectors[100:300] = vectors[100]  # a hot vector: ties go to smaller ids
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [1.0, None] * 4), (905, [1.0]), (None, [1.0] * 8)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest_vectors(frame, F.col("vec_id") % 50 == 0, k=7, factor=1.0, shard_rows=150).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    taking_part = [i for i in range(600) if vectors[i].any()]
    exact = {i: [Fraction(x) for x in vectors[i].tolist()] for i in taking_part}
    for i in filter(exact.__contains__, range(0, 600, 50)):
        scores = {j: float(sum(x * y for x, y in zip(exact[i], exact[j]))) for j in taking_part if j != i}
        assert found[i] == sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:7]


def test_many_equal_candidates_are_settled_in_parts(monkeypatch):
    monkeypatch.setattr(vector_search, "OPEN_PAIRS", 50)
    vectors = np.eye(300)[:, :300] + np.eye(300)[0]  # all but the first are equally near to one another
    tree = vector_search.VantageTree(np.arange(300), vectors, copies=6)
    query, near, score = tree.search(np.array([9]), vectors[9:10], 5, 1.0)
    assert near.tolist() == [0, 1, 2, 3, 4] and score.tolist() == [2, 1, 1, 1, 1]


def test_no_vectors_no_neighbours(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>, score string")
    assert nearest_vectors(empty, F.col("vec_id") % 20 == 0).isEmpty()
