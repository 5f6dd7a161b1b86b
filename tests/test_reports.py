from __future__ import annotations

import pytest

from adlens.functions.funnel import MEASURES
from adlens.operators import reports as R
from adlens.plans import reports as P
from adlens.plans.sql import sql_over_events
from tests.helpers import ad_rows, duck_rows, rows_of

# (requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid) -> standard, exclusive
FUNNEL_CASES = [
    ((1, 1, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0)),
    ((1, 4, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0)),
    ((1, 3, 1, 1, 1, 1, 9), (1, 1, 1, 1, 1, 0, 0, 2, 3), (1, 1, 1, 1, 0, 0, 0, 0, 0)),
    ((2, 0, 1, 1, 0, 1, 9), (0, 0, 0, 0, 1, 1, 0, 2, 3), (0, 0, 0, 0, 1, 1, 0, 0, 3)),
    ((3, 0, 1, 1, 0, 1, 0), (0, 0, 0, 0, 0, 0, 1, 2, 3), (0, 0, 0, 0, 0, 0, 1, 0, 3)),
    ((2, 3, 0, 1, 1, 1, 9), (0, 0, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0)),
]
FLAG_NAMES = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid"]


def _row(flags, **extra):
    r = dict(zip(FLAG_NAMES, flags))
    r.update(winprice=2000.0, adpayment=3000.0, provincename="P", cityname="C")
    r.update(extra)
    return r


@pytest.mark.parametrize("flags,standard,exclusive", FUNNEL_CASES)
def test_funnel_rules_per_row(spark, flags, standard, exclusive):
    df = ad_rows(spark, [_row(flags)])
    std = R.funnel_report(df, ["provincename"]).first()
    exc = R.funnel_report(df, ["provincename"], "exclusive", True).first()
    assert tuple(std[m] for m in MEASURES) == standard
    assert tuple(exc[m] for m in MEASURES) == tuple(float(x) for x in exclusive)


def test_nulls_count_as_false_and_add_zero(spark):
    df = ad_rows(spark, [_row((1, None, 1, 1, 1, 1, 9), winprice=None), _row((None,) * 7)])
    r = R.funnel_report(df, ["provincename"]).first()
    assert r["ysrequest"] == 0 and r["cybid"] == 1 and r["cybidsuccees"] == 1
    assert r["dapcost"] == 0.0 and r["dsppayment"] == 3.0


def test_device_and_os_labels_group_by_raw_code(spark):
    rows = [_row(c, devicetype=d, client=k) for c, _, _ in FUNNEL_CASES for d, k in [(1, 1), (2, 2), (5, 3), (None, None)]]
    dev = {r["devicetype"]: r["devicename"] for r in R.funnel_by_device(ad_rows(spark, rows)).collect()}
    assert dev == {1: "手机", 2: "平板", 5: "其他", None: "其他"}
    os_ = {r["client"]: r["client_os"] for r in R.funnel_by_os(ad_rows(spark, rows)).collect()}
    assert os_ == {1: "Android", 2: "iOS", 3: "wp", None: "其他"}


def test_region_counts_keep_null_and_blank_apart(spark):
    rows = [{"provincename": p, "cityname": c} for p, c in
            [("A", None), ("A", ""), ("A", " "), ("A", ""), (None, "x"), ("A", "x")]]
    df = ad_rows(spark, rows)
    got = {(r["provincename"], r["cityname"]): r["ct"] for r in R.region_counts(df).collect()}
    assert got == {("A", None): 1, ("A", ""): 2, ("A", " "): 1, (None, "x"): 1, ("A", "x"): 1}
    dflt = {(r["provincename"], r["cityname"]): r["ct"] for r in R.region_counts_default_city(df).collect()}
    assert dflt == {("A", "未知"): 3, ("A", " "): 1, (None, "x"): 1, ("A", "x"): 1}
    ordered = [(r["ct"], r["provincename"], r["cityname"]) for r in R.sort_region_counts(R.region_counts(df)).collect()]
    assert ordered[0] == (2, "A", "")
    assert ordered[1:] == sorted(ordered[1:], key=lambda t: (-t[0], t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""))


def test_all_dimensions_share_totals(spark, sf001):
    rep = P.funnel_all_dimensions(spark, sf001)
    totals = {r["dimension"]: r for r in rep.groupBy("dimension").sum(*MEASURES[:7]).collect()}
    first = next(iter(totals.values()))
    for r in totals.values():
        assert [r[f"sum({m})"] for m in MEASURES[:7]] == [first[f"sum({m})"] for m in MEASURES[:7]]


def test_report_plan_is_one_pruned_scan_and_one_shuffle(spark, sf001):
    df = P.funnel_by_region_report(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "sessionid" not in scan.split("ReadSchema")[1].split("\n")[0]


WITH_REFERENCE_SQL = [
    (P.region_count_report, P.REGION_COUNT_SQL),
    (P.region_count_default_city, P.REGION_COUNT_DEFAULT_CITY_SQL),
    (P.funnel_by_region_report, P.FUNNEL_BY_REGION_SQL),
    (P.funnel_by_region_exclusive_text, P.FUNNEL_BY_REGION_EXCLUSIVE_SQL),
    (P.funnel_by_carrier_report, P.FUNNEL_BY_CARRIER_SQL),
    (P.funnel_by_network_report, P.FUNNEL_BY_NETWORK_SQL),
    (P.funnel_by_device_report, P.FUNNEL_BY_DEVICE_SQL),
    (P.funnel_by_os_report, P.FUNNEL_BY_OS_SQL),
    (P.funnel_by_channel_report, P.FUNNEL_BY_CHANNEL_SQL),
    (P.funnel_by_app_report, P.FUNNEL_BY_APP_SQL),
    (P.funnel_all_dimensions, P.FUNNEL_ALL_DIMENSIONS_SQL),
    (P.funnel_by_day, P.FUNNEL_BY_DAY_SQL),
    # The SQL-over-table job's default statement is the region funnel.
    (sql_over_events, P.FUNNEL_BY_REGION_SQL),
]


@pytest.mark.parametrize("job,sql", WITH_REFERENCE_SQL, ids=[j.__name__ for j, _ in WITH_REFERENCE_SQL])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_reference_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    df = job(spark, tables)
    assert rows_of(df) == duck_rows(tables, sql, df.columns)
