from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from adlens.plans import model as M
from adlens.plans import sketches as K
from adlens.plans.tags import user_profiles_text
from adlens.functions.ids import has_device_id, primary_user_id
from adlens.sources.tables import read_ad_log


def test_distinct_users_by_region_within_tolerance(spark, sf001):
    est = {r["provincename"]: r["users_estimate"] for r in K.approx_distinct_users_by_region(spark, sf001).collect()}
    ev = read_ad_log(spark, sf001)
    exact = {
        r["provincename"]: r["n"]
        for r in ev.select("provincename", F.when(has_device_id(), primary_user_id()).alias("u"))
        .groupBy("provincename").agg(F.count_distinct("u").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n + 1, (k, est[k], n)


def test_tag_reach_within_tolerance(spark, sf001):
    est = {r["tag"]: r["users_estimate"] for r in K.approx_tag_reach(spark, sf001).collect()}
    exact = {r["tag"]: r["n"] for r in user_profiles_text(spark, sf001).groupBy("tag").agg(F.count("*").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n + 1, (k, est[k], n)


def test_winprice_quantiles_rank_condition(spark, sf001):
    got = {r["provincename"]: r for r in K.approx_winprice_quantiles_by_region(spark, sf001).collect()}
    prices = {}
    for r in read_ad_log(spark, sf001).where("iswin = 1 AND winprice IS NOT NULL").select("provincename", "winprice").collect():
        prices.setdefault(r["provincename"], []).append(r["winprice"])
    assert got.keys() == prices.keys()
    for k, values in prices.items():
        values.sort()
        n = len(values)
        assert got[k]["wins"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[k][col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (k, col, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (k, col)


def test_click_model_learns_held_out_signal(spark):
    # made-up impressions: app "hot" is clicked far more often than app "cold"
    rnd = random.Random(3)
    rows = []
    for i in range(4000):
        app = "hot" if i % 2 else "cold"
        clicked = rnd.random() < (0.6 if app == "hot" else 0.05)
        rows.append((f"u{i % 300}", app, "P", "1", "1", "WIFI", ["Kx"], 1.0 if clicked else 0.0))
    df = spark.createDataFrame(rows, "user_id string, app string, provincename string, devicetype string, "
                                     "client string, networkmannername string, tag_words array<string>, label double")
    train, test = df.randomSplit([0.7, 0.3], seed=11)
    model = M.fit_click_model(train)
    scored = M.score(model, test).select("app", "label", "p_click").collect()
    hot = [r["p_click"] for r in scored if r["app"] == "hot"]
    cold = [r["p_click"] for r in scored if r["app"] == "cold"]
    assert sum(hot) / len(hot) > 0.45 and sum(cold) / len(cold) < 0.15
    accuracy = sum((r["p_click"] > 0.5) == (r["label"] == 1.0) for r in scored) / len(scored)
    assert accuracy > 0.7


def test_click_model_leaves_out_stop_words(spark):
    """Made-up rows whose only signal is one keyword: as a stop word it must not count."""
    rows = [("u", "a", "P", "1", "1", "WIFI", ["Kthe" if i % 2 else "Kzoo"], float(i % 2)) for i in range(200)]
    df = spark.createDataFrame(rows, "user_id string, app string, provincename string, devicetype string, "
                                     "client string, networkmannername string, tag_words array<string>, label double")
    stops = M.stop_word_list(spark.createDataFrame([("the",), ("zoo",), ("the",), (None,)], "word string"))
    assert sorted(stops) == ["the", "zoo"]
    spread = [{round(r["p_click"], 3) for r in M.score(M.fit_click_model(df, words), df).collect()} for words in ((), stops)]
    assert len(spread[0]) == 2 and len(spread[1]) == 1
    with pytest.raises(ValueError):
        M.stop_word_list(spark.createDataFrame([("a",), ("b",)], "word string"), most=1)


def test_click_model_job_scores_users(spark, sf001):
    out = M.click_propensity_model(spark, sf001)
    rows = out.collect()
    assert rows and all(0.0 <= r["p_click"] <= 1.0 for r in rows)
    assert out.select("user_id").distinct().count() == len(rows)
