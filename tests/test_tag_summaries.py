"""Audience overlap from stored summaries: against exact numbers, and which days are renewed."""

from __future__ import annotations

import pytest

from adlens.plans import sketches
from adlens.sources import sinks
from adlens.sources.tag_summaries import renew_tag_summaries, tag_audiences, tag_overlap
from tests.helpers import duck_rows

PROFILES = "user_id string, day string, tags array<struct<tag:string,weight:bigint>>"


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_overlap_is_close_to_the_exact_numbers(spark, data_root, folder):
    found = {r["tag"]: r[1:] for r in sketches.tag_overlap_by_days(spark, f"{data_root}/{folder}").collect()}
    columns = ["tag", "both_users", "tag_only_users", "t_only_users"]
    exact = {r[0]: r[1:] for r in duck_rows(f"{data_root}/{folder}", sketches.EXACT_TAG_OVERLAP_SQL, columns)}
    assert found.keys() == exact.keys() and found
    assert all(abs(a - b) <= 0.05 * sum(exact[tag]) + 1 for tag in exact for a, b in zip(found[tag], exact[tag]))


def test_an_upsert_renews_the_summaries_of_its_days_alone(spark, scratch):
    profiles, summaries = f"{scratch}/profiles", f"{scratch}/summaries"
    days = [("", "20260301", [("x", 1), ("y", 1)]), ("b", "20260301", [("x", 1), ("y", 0), (None, 1)]), ("b", "20260302", [("x", 2)])]
    sinks.seed_profile_store(spark, profiles, spark.createDataFrame(days, PROFILES))
    assert renew_tag_summaries(spark, profiles, summaries) == ["20260301", "20260302"]
    assert renew_tag_summaries(spark, profiles, summaries) == []
    overlap = lambda *span: {tuple(r) for r in tag_overlap(tag_audiences(spark, summaries, *span), "y").collect()}
    assert overlap("20260301", "20260302") == {("x", 1, 1, 0)}
    assert overlap("20260302", "20260302") == {("x", 0, 1, 0)}  # nobody holds y
    assert overlap("20260401", "20260402") == set()
    sinks.upsert_profiles(spark, profiles, spark.createDataFrame([("b", "20260302", [("y", 1)])], PROFILES))
    assert renew_tag_summaries(spark, profiles, summaries) == ["20260302"]
    assert overlap("20260302", "20260302") == set()
    assert overlap("20260301", "20260302") == {("x", 2, 0, 0)}
