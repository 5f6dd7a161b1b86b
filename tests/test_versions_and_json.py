"""Versioned tables after interrupted and empty writes, and lines that are nearly JSON.

All rows here are made up for the tests, malformed lines included.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens.operators.geo import extract_business_districts
from adlens.operators.logins import malformed_login_lines, parse_login_lines
from adlens.sources.sinks import publish_lookup, read_latest, read_profile_store, seed_profile_store, upsert_profile_day, write_new_version
from adlens.streaming.running import compact_partial_aggregates, read_partial_aggregates
from adlens.streaming.jobs import funnel_by_region_stream, login_terminal_counts_stream, region_counts_stream

TAGS = "array<struct<tag:string,weight:bigint>>"


def test_a_write_cut_short_is_never_read(spark, scratch):
    root = f"{scratch}/lookup"
    write_new_version(spark.range(10), root)
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/v=1")
    assert read_latest(spark, root).count() == 10
    assert write_new_version(spark.range(4), root) == 2
    assert read_latest(spark, root).count() == 4


def test_a_profile_store_can_be_created_again_after_a_try_cut_short(spark, scratch):
    root, rows = f"{scratch}/store", spark.createDataFrame([("u", "20260301", []), ("w", "20260302", [])], f"user_id string, day string, tags {TAGS}")
    rows.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("day").parquet(f"{root}/v=0")
    assert read_profile_store(spark, root).isEmpty()
    seed_profile_store(spark, root, rows)
    assert sorted(r.user_id for r in read_profile_store(spark, root).collect()) == ["u", "w"]
    with pytest.raises(FileExistsError):
        seed_profile_store(spark, root, rows)


def test_batches_can_be_folded_again_after_a_try_cut_short(spark, scratch):
    root, sums = f"{scratch}/parts", (["tag"], ["weight"])
    for batch in (0, 1):
        spark.range(4).selectExpr("cast(id as string) tag", "id weight").write.parquet(f"{root}/batch={batch}")
    wanted = {str(i): 2 * i for i in range(4)}
    read = lambda: {r.tag: r.weight for r in read_partial_aggregates(spark, root, *sums).collect()}
    spark.sql("select '0' tag, 0L weight").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}_base/upto=1")
    assert read() == wanted
    assert compact_partial_aggregates(spark, root, *sums) == 1
    assert read() == wanted and compact_partial_aggregates(spark, root, *sums) == 1 and read() == wanted


def test_empty_lookup_can_be_published_to(spark, scratch):
    rows = spark.createDataFrame([("a", "A")], "appid string, appname string")
    write_new_version(rows.limit(0), f"{scratch}/apps")
    publish_lookup(spark, f"{scratch}/apps", rows, "appid")
    assert read_latest(spark, f"{scratch}/apps").count() == 1


def test_replacing_a_day_with_nothing_empties_it(spark, scratch):
    root = f"{scratch}/store"
    seed_profile_store(spark, root, spark.createDataFrame([("u", "20260301", []), ("u", "20260302", [])], f"user_id string, day string, tags {TAGS}"))
    for version in (1, 2):
        assert upsert_profile_day(spark, root, "20260302", spark.createDataFrame([], f"user_id string, tags {TAGS}"), replace_day=True) == version
        assert [r.day for r in read_profile_store(spark, root).collect()] == ["20260301"]


def test_only_whole_json_objects_are_logins(spark):
    bad = ['{"terminal":"ios"}{"terminal":"web"}', "{'terminal':'sq'}", '{"terminal":"ios"} x', '{"terminal":"ios"', "", '{"a":1},{"b":2}', '{"money":NaN}', '{"x":-Infinity}']
    good = ['{"terminal":"web","money":12.50,"amount":1e2}', ' {"money":1234567890123456789012, "status" : 1} ']
    lines = spark.createDataFrame([(x,) for x in bad + good], "line string")
    assert sorted(r.line for r in malformed_login_lines(lines).collect()) == sorted(bad)
    found = sorted(((r.money, r.amount, r.status) for r in parse_login_lines(lines).collect()))
    assert found == [("12.50", "1e2", None), ("1234567890123456789012", None, "1")]


def test_reply_with_trailing_text_has_no_districts(spark):
    body = '{"status":0,"result":{"business":"A,B"}}'
    nan = '{"status":0,"x":NaN,"result":{"business":"A,B"}}'
    replies = spark.createDataFrame([("1", "1", 200, body), ("2", "2", 200, body + " garbage"), ("3", "3", 200, nan)], "lat string, long string, http_status int, body string")
    found = extract_business_districts(replies.withColumn("fetched_at", F.current_timestamp()))
    assert {r.lat: r.business for r in found.collect()} == {"1": "A;B", "2": "", "3": ""}


def test_streams_over_empty_tables_are_empty(spark, sf001, scratch):
    for name in ("ad_log", "login_lines"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job in (region_counts_stream, funnel_by_region_stream, login_terminal_counts_stream):
        assert job(spark, scratch).count() == 0
