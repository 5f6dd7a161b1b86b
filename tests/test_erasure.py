"""Erasing people from the stored log and the profile store."""

from __future__ import annotations

import pytest

from adlens.operators import identity
from adlens.plans import erasure
from adlens.sources import log_store, sinks
from tests.helpers import ad_rows

PROFILES = "user_id string, day string, tags array<struct<tag:string,weight:bigint>>"


@pytest.fixture()
def stores(spark, scratch):
    """A log of two deliveries and a profile store, made up for the test: a, b and c are one person, d another."""
    log, profiles = f"{scratch}/log", f"{scratch}/profiles"
    rows = [dict(sessionid="1", imei="a", mac="b"), dict(sessionid="2", mac="b"), dict(sessionid="3", imei="d"), dict(sessionid="4")]
    log_store.add_delivery(ad_rows(spark, rows).selectExpr("*", "if(sessionid = '2', null, date'2026-03-02') AS day"), log, "one")
    log_store.add_delivery(ad_rows(spark, [dict(sessionid="5", imei="d")]).selectExpr("*", "date'2026-03-03' AS day"), log, "two")
    stored = [("MC:b", "20260301", [("TM:c", 0)]), ("TM:c", "20260302", [("x", 1)]), ("TM:d", "20260301", [("x", 1)])]
    sinks.seed_profile_store(spark, profiles, spark.createDataFrame(stored, PROFILES))
    return log, profiles, f"{scratch}/record"


def left(spark, log, profiles):
    return (
        {r["sessionid"] for r in log_store.read_log(spark, log).collect()},
        {(r["user_id"], r["day"]) for r in sinks.read_profile_store(spark, profiles).collect()},
    )


def test_a_request_erases_the_whole_person_and_nobody_else(spark, stores):
    log, profiles, record = stores
    requests = spark.createDataFrame([("TM:c",), ("TM:a",), ("TM:nobody",)], "user_id string")
    assert [tuple(r) for r in erasure.run_erasure(spark, requests, log, profiles, record).collect()] == [("MC:b", 2, 2)]
    assert left(spark, log, profiles) == ({"3", "4", "5"}, {("TM:d", "20260301")})
    old = sinks.superseded_folders(spark, f"{log}/delivery=one") + sinks.superseded_folders(spark, profiles)
    assert len(old) == 4 and sinks.superseded_folders(spark, f"{log}/delivery=two") == []


def test_a_run_cut_short_can_be_run_again(spark, stores, monkeypatch):
    log, profiles, record = stores
    requests = spark.createDataFrame([("TM:a",)], "user_id string")
    whole = sinks.replace_days

    def only_the_log(rows, root, days):
        if root == profiles:
            raise RuntimeError("stopped for the test")
        whole(rows, root, days)

    monkeypatch.setattr(sinks, "replace_days", only_the_log)
    with pytest.raises(RuntimeError):
        erasure.run_erasure(spark, requests, log, profiles, record)
    monkeypatch.setattr(sinks, "replace_days", whole)
    # The log rows that linked a to c are gone, but whom to erase is on record.
    assert [tuple(r) for r in erasure.run_erasure(spark, requests, log, profiles, record).collect()] == [("MC:b", 2, 2)]
    assert left(spark, log, profiles) == ({"3", "4", "5"}, {("TM:d", "20260301")})


def test_the_ids_of_the_log_are_gathered_once(spark, stores, monkeypatch):
    log, profiles, record = stores
    gathered, row_ids = [], identity.row_ids
    monkeypatch.setattr(identity, "row_ids", lambda *args, **kwargs: gathered.append(args) or row_ids(*args, **kwargs))
    requests = spark.createDataFrame([("TM:a",)], "user_id string")
    assert [tuple(r) for r in erasure.run_erasure(spark, requests, log, profiles, record).collect()] == [("MC:b", 2, 2)]
    assert len(gathered) == 1
