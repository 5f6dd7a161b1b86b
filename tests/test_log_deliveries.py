"""Deliveries of log lines: the corrected report against reference SQL, repeated and cut-short loads."""

from __future__ import annotations

import pytest

from adlens.operators.reports import funnel_by_day
from adlens.plans import ingest
from adlens.sources.log_store import add_delivery, read_log, read_report_days
from adlens.sources.schema import AD_LOG_COLUMNS
from adlens.sources.sinks import day_folders
from tests.helpers import ad_rows, duck_rows, rows_of

NAMES = [name for name, _ in AD_LOG_COLUMNS]


def line(**fields: str) -> tuple[str]:
    return (",".join(fields.get(name, "") for name in NAMES),)


def shown(day: str, province: str = "p") -> tuple[str]:
    return line(sessionid="s", requestmode="2", iseffective="1", provincename=province, requestdate=day and f"{day} 10:00:00", mediatype="1")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_root, folder):
    found = ingest.load_log_delivery(spark, f"{data_root}/{folder}")
    assert rows_of(found) == duck_rows(f"{data_root}/{folder}", ingest.LOAD_LOG_DELIVERY_SQL, found.columns)


def test_a_delivery_counts_once_and_corrects_its_days_alone(spark, scratch):
    log, report = f"{scratch}/log", f"{scratch}/report"
    load = lambda name, *lines: ingest.run_load_lines(spark.createDataFrame(lines, "line string"), name, log, report)
    shows = lambda: {(str(r["day"]), r["provincename"]): r["shows"] for r in read_report_days(spark, report, funnel_by_day(ad_rows(spark, [{}])).schema).collect()}
    assert load("first", shown("2026-03-02"), shown("2026-03-03"), ("too,short",), ("",)) == 2
    first_days = day_folders(spark, report)
    assert load("late", shown("2026-03-02"), shown("2026-03-02", "q"), shown("")) == 0
    expected = {("2026-03-02", "p"): 2, ("2026-03-02", "q"): 1, ("2026-03-03", "p"): 1, ("None", "p"): 1}
    assert shows() == expected
    assert day_folders(spark, report)["2026-03-03"] == first_days["2026-03-03"]
    load("late", shown("2026-03-02"), shown("2026-03-02", "q"), shown(""))
    assert shows() == expected and read_log(spark, log).count() == 5
    assert load("none", ("",)) == 1 and shows() == expected


def test_a_load_cut_short_can_be_run_again(spark, scratch):
    rows = ad_rows(spark, [dict(sessionid="s", requestdate="2026-03-02 10:00:00", requestmode=2, iseffective=1)])
    log, report = f"{scratch}/log", f"{scratch}/report"
    # Made up for the test: files of a write that never finished, and a load that ended before its report.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{log}/delivery=a/v=0/day=2026-03-02")
    assert read_log(spark, log).count() == 0
    add_delivery(rows.selectExpr("*", "date'2026-03-02' AS day"), log, "a")
    ingest.run_load_delivery(rows, "a", log, report)
    assert [r["shows"] for r in read_report_days(spark, report, funnel_by_day(rows).schema).collect()] == [1]
    assert read_log(spark, log).count() == 1


def test_delivery_names_stay_inside_the_log(spark, scratch):
    with pytest.raises(ValueError):
        add_delivery(ad_rows(spark, [{}]), scratch, "../other")
