from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adlens.functions import tags as T
from adlens.functions.numbers import plain_double
from adlens.operators import identity as I
from adlens.operators.geo import geocoding_worklist
from adlens.operators.profiles import lookalike_scores
from adlens.plans import geo, identity, ingest, tags
from adlens.sources import sinks
from adlens.sources.ingest import dropped_lines, ingest_audit
from tests.helpers import ad_rows, duck_rows, rows_of

TAGS = "array<struct<tag:string,weight:bigint>>"
JOBS = [
    (identity.campaign_reach_frequency, identity.CAMPAIGN_REACH_FREQUENCY_SQL),
    (identity.daily_profiles_store_read, identity.DAILY_PROFILES_STORE_READ_SQL),
    (identity.profile_history_by_identity, identity.PROFILE_HISTORY_BY_IDENTITY_SQL),
    (identity.unified_profiles_with_districts, identity.UNIFIED_PROFILES_WITH_DISTRICTS_SQL),
    (geo.geocoding_worklist, geo.GEOCODING_WORKLIST_SQL),
    (ingest.ingest_audit, ingest.INGEST_AUDIT_SQL),
    (tags.lookalike_audience, tags.LOOKALIKE_AUDIENCE_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    found = job(spark, sf001)
    assert rows_of(found) == duck_rows(sf001, sql, found.columns)


def test_placeholder_ids_do_not_join_people(spark):
    shown = dict(requestmode=2, iseffective=1, adorderid=7)
    rows = [dict(shown, imei=f"phone{i}", mac="00:00") for i in range(25)]  # one placeholder address on all handsets
    rows += [dict(shown, imei="phone1", idfa="x"), dict(shown, idfa="x"), dict(shown, mac="00:00"), dict(shown, adorderid=0, imei="phone2"), dict(shown)]
    assert {tuple(r) for r in I.campaign_reach_frequency(ad_rows(spark, rows)).collect()} == {(7, 1, 24), (7, 3, 1)}


def test_profiles_follow_a_person_whose_key_changed(spark):
    store = spark.createDataFrame(
        [("TM:b", "1", [("t", 2), ("t", 1), ("TM:a", 0), (None, 5), ("u", None)]), ("TM:a", "1", [("t", 4)]), ("TM:z", "2", [("t", 1)]), ("TM:y", "2", [])],
        f"user_id string, day string, tags {TAGS}",
    )
    found = I.profile_history(ad_rows(spark, [dict(imei="b", mac="m")]), store)
    assert {tuple(r) for r in found.collect()} == {("MC:m", "1", "t", 7), ("MC:m", "1", "TM:a", 0), ("TM:z", "2", "t", 1)}


def test_store_ignores_unfinished_batches_and_repeats_change_nothing(spark, scratch):
    schema, root = f"user_id string, day string, tags {TAGS}", f"{scratch}/store"
    sinks.seed_profile_store(spark, root, spark.createDataFrame([("a", "1", [("x", 1)]), ("b", "2", [])], schema))
    batch = spark.createDataFrame([("a", "1", [("y", 2)]), ("c", "3", [(None, None)])], schema)
    for version in (1, 2):
        assert sinks.upsert_profiles(spark, root, batch) == version
        stored = {(r.user_id, r.day): [tuple(t) for t in r.tags] for r in sinks.read_profile_store(spark, root).collect()}
        assert stored == {("a", "1"): [("y", 2)], ("b", "2"): [], ("c", "3"): [(None, None)]}
    sinks.upsert_profiles(spark, root, batch.withColumn("tags", F.array().cast(TAGS)))
    os.remove(f"{root}/v=3/_SUCCESS")  # as if the write had been cut short
    assert sinks.read_profile_store(spark, root, ["1"]).first().tags[0].tag == "y"
    assert sinks.upsert_profiles(spark, root, batch.limit(0)) == 4


def test_lookalikes_are_scored_by_angle(spark):
    profiles = spark.createDataFrame([("s", "a", 3), ("u", "a", 5), ("v", "a", 1), ("v", "b", 1), ("w", "b", 2)], "user_id string, tag string, weight long")
    seeds = spark.createDataFrame([("s",)], "user_id string")
    assert {r.user_id: round(r.score, 6) for r in lookalike_scores(profiles, seeds).collect()} == {"u": 1.0, "v": 0.707107, "w": 0.0}
    assert lookalike_scores(profiles, seeds.limit(0)).isEmpty()


def test_audit_counts_what_ingest_turns_into_zero(spark):
    fields = ["s", "1.5", "", "+7"] + [""] * 81
    lines = spark.createDataFrame([(",".join(fields) + "\r",), (",".join(fields) + ",more",), ("a,b",), ("," * 84,), ("," * 84 + "\r",)], "line string")
    found = {r.column_name: (r.empty, r.unreadable) for r in ingest_audit(lines).collect()}
    assert len(found) == 85 and list(found.values())[:4] == [(0, 0), (0, 2), (2, 0), (0, 0)]
    assert dropped_lines(lines) == 3


def test_only_plainly_written_doubles_are_readable(spark):
    plain = ["1", "-1.5", ".5", "5.", "1e3", " 1.5d ", "NaN", "-Infinity", "2F"]
    others = ["nan", "inf", "INFINITY", "0x1p3", "1_5", "e3", ".", " ", "1.5dd", "１"]
    rows = spark.createDataFrame([(x,) for x in plain + others], "x string")
    assert [r.x for r in rows.where(plain_double("x")).collect()] == plain


def test_worklist_leaves_out_answered_points(spark):
    events = ad_rows(spark, [dict(lat="30", long="100")] * 2 + [dict(lat="30.0", long="100"), dict(lat="31", long="100"), dict(lat="99", long="100")])
    replies = spark.createDataFrame([("30.0", "100", 200, '{"status":0}'), ("31", "100", 200, '{"status":0} x'), ("30", "100", 500, '{"status":0}')], "lat string, long string, http_status int, body string")
    assert {tuple(r) for r in geocoding_worklist(events, replies).collect()} == {("30", "100", 2), ("31", "100", 1)}


def test_unified_profiles_take_further_rules(spark):
    events = ad_rows(spark, [dict(imei="a", devicetype=1), dict(imei="a", mac="m", devicetype=1)])
    names = spark.createDataFrame([], "appid string, appname string")
    found = I.unified_profiles(events, names, spark.createDataFrame([], "word string"), extra_rules=[T.tag_if(F.col("devicetype") == 1, F.lit("phone"))])
    assert {(r.user_id, r.weight) for r in found.where("tag = 'phone'").collect()} == {("MC:m", 2)}


def test_profile_history_sums_tags_once(spark, monkeypatch):
    gathered, row_ids = [], I.row_ids
    monkeypatch.setattr(I, "row_ids", lambda *args, **kwargs: gathered.append(args) or row_ids(*args, **kwargs))
    store = spark.createDataFrame([("TM:b", "1", [("t", 2), ("t", 1)]), ("MC:m", "1", [("t", 4)])], f"user_id string, day string, tags {TAGS}")
    found = I.profile_history(ad_rows(spark, [dict(imei="b", mac="m")]), store)
    assert [tuple(r) for r in found.collect()] == [("MC:m", "1", "t", 7)]
    assert len(gathered) == 1
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
