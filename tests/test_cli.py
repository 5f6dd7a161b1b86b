from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from adlens.__main__ import main
from adlens.functions.funnel import MEASURES
from adlens.plans.catalog import TEXT_WRITERS, jobs
from adlens.plans.geo import build_district_dictionary
from adlens.plans.reports import funnel_by_device_report, funnel_by_region_report
from adlens.sources import sinks
from tests.helpers import rows_of


def test_catalog_lists_every_job():
    names = set(jobs())
    assert {"funnel_by_region_report", "unified_profiles", "user_profiles_stream", "ingest_ad_log_lines"} <= names
    assert all(callable(fn) for fn in jobs().values())


def test_run_writes_a_job_result(spark, sf001, scratch):
    assert main(["run", "funnel_by_region_report", "--tables", sf001, "--output", f"{scratch}/out"]) == 0
    assert rows_of(spark.read.parquet(f"{scratch}/out")) == rows_of(funnel_by_region_report(spark, sf001))


def test_report_table_appends(spark, sf001, scratch):
    for _ in range(2):
        main(["report-table", "rpt_device", "--tables", sf001, "--reports", scratch])
    once = rows_of(funnel_by_device_report(spark, sf001))
    assert rows_of(spark.read.parquet(f"{scratch}/rpt_device")) == once + once


def test_report_table_goes_to_a_database(sf001, monkeypatch):
    """No database here: what Spark's writer would get is looked at instead. The login is made up."""
    sent = []
    monkeypatch.setattr(DataFrameWriter, "mode", lambda self, mode: sent.append(mode) or self)
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda self, url, table, properties: sent.append((url, table, properties)))
    monkeypatch.setenv("MADE_UP_PASSWORD", "not a real one")
    to = ["report-table", "rpt_device", "--tables", sf001, "--jdbc", "jdbc:made-up"]
    main(to)
    main([*to, "--user", "reporter", "--password-variable", "MADE_UP_PASSWORD", "--mode", "errorifexists"])
    login = {"user": "reporter", "password": "not a real one"}
    assert sent == ["append", ("jdbc:made-up", "rpt_device", {}), "errorifexists", ("jdbc:made-up", "rpt_device", login)]


def _lines(folder: str) -> list[str]:
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return [line.rstrip("\n") for part in parts for line in open(f"{folder}/{part}", encoding="utf-8", newline="\n")]


@pytest.mark.parametrize("job", sorted(TEXT_WRITERS))
def test_text_jobs_write_their_lines(spark, data_root, scratch, job):
    tables = f"{data_root}/sf0.001"
    main(["write-text", job, "--tables", tables, "--output", f"{scratch}/out"])
    lines, rows = _lines(f"{scratch}/out"), jobs()[job](spark, tables).collect()
    text = lambda value: "null" if value is None else str(value)
    if job == "region_count_tsv":
        assert [int(line.split("\t")[0]) for line in lines] == [r["ct"] for r in rows]  # in the report's order
        assert sorted(lines) == sorted("\t".join(text(r[c]) for c in ("ct", "provincename", "cityname")) for r in rows)
    elif job == "user_profiles_text":
        users: dict[str, list] = {}
        for r in rows:
            users.setdefault(r["user_id"], []).append((r["tag"], r["weight"]))
        assert sorted(lines) == sorted(",".join([user, *(f"{t},{w}" for t, w in sorted(found))]) for user, found in users.items())
    else:
        names = [c for c in rows[0].asDict() if c not in MEASURES]
        begins = sorted(",".join([*(text(r[c]) for c in names), text(r[MEASURES[0]])]) for r in rows)
        assert len(lines) == len(rows) and all(line.startswith(b + ",") for line, b in zip(sorted(lines), begins, strict=True))


def test_districts_are_published_as_a_new_version(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    for _ in range(2):
        main(["build-districts", "--tables", tables, "--dictionary", scratch])
        assert rows_of(sinks.read_latest(spark, scratch)) == rows_of(build_district_dictionary(spark, tables))
