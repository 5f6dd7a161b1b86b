"""People over time, graph measures, prices and subtotals: against reference SQL and on rows made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adlens.operators import graphs
from adlens.operators import people as P
from adlens.operators.prices import unusual_win_prices
from adlens.operators.profiles import profile_changes
from adlens.operators.reports import funnel_subtotals
from adlens.plans import people, reports
from tests.helpers import ad_rows, duck_rows, rows_of

JOBS = [
    (people.click_attribution, people.CLICK_ATTRIBUTION_SQL),
    (people.usage_sessions, people.USAGE_SESSIONS_SQL),
    (people.returning_people, people.RETURNING_PEOPLE_SQL),
    (people.tightly_knit_devices, people.TIGHTLY_KNIT_DEVICES_SQL),
    (people.profile_change_feed, people.PROFILE_CHANGE_FEED_SQL),
    (reports.funnel_subtotals, reports.FUNNEL_SUBTOTALS_SQL),
    (reports.unusual_win_prices, reports.UNUSUAL_WIN_PRICES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_reference_sql(spark, data_root, job, sql, folder):
    found = job(spark, f"{data_root}/{folder}")
    assert rows_of(found) == duck_rows(f"{data_root}/{folder}", sql, found.columns)


def test_clicks_go_to_the_last_impression_of_the_last_day(spark):
    at = lambda day, time, **more: dict(requestdate=f"2026-03-0{day} {time}", iseffective=1, adorderid=7, imei="a", **more)
    shown = [at(1, "10:00:00", sessionid="s1", requestmode=2), at(1, "10:00:00", sessionid="s0", requestmode=2), at(1, "23:59:59", sessionid="s2", requestmode=2)]
    clicks = [at(1, "10:00:00", sessionid="c1"), at(2, "23:59:59", sessionid="c2"), at(3, "00:00:00", sessionid="c3"), at(1, "09:59:59", sessionid="c4")]
    clicks += [dict(at(1, "12:00:00", sessionid="c5"), adorderid=8), dict(at(1, "12:00:00", sessionid="c6"), imei=None), dict(at(1, "12:0", sessionid="c7"))]
    found = P.click_attribution(ad_rows(spark, shown + [dict(c, requestmode=3) for c in clicks]))
    wanted = {"c1": ("s0", 0), "c2": ("s2", 86400)} | dict.fromkeys(["c3", "c4", "c5", "c6", "c7"], (None, None))
    assert {r.sessionid: (r.shown_sessionid, r.seconds) for r in found.collect()} == wanted


def test_a_pause_of_half_an_hour_ends_a_session(spark):
    times = ["09:00:00", "09:29:59", "09:59:59", "10:00:00", "10:00:00"]
    rows = [dict(requestdate=f"2026-03-01 {t}", imei="a", appid=app) for t, app in zip(times, ["x", "x", "y", "", None], strict=True)]
    found = P.usage_sessions(ad_rows(spark, rows + [dict(requestdate="?", imei="a")]))
    assert sorted((r.started_at[11:], r.ended_at[11:], r.events, r.apps) for r in found.collect()) == [("09:00:00", "09:29:59", 2, 1), ("09:59:59", "10:00:00", 3, 1)]


def _optimized(df) -> list[str]:
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_sessions_gather_log_rows_by_their_ids_once(spark):
    found = P.usage_sessions(ad_rows(spark, [dict(requestdate="2026-03-01 09:00:00", imei="a", appid="x")]))
    assert not [line for line in _optimized(found) if "Aggregate [user_ids" in line]


def test_clicks_and_impressions_come_from_one_scan(spark, scratch):
    at = dict(requestdate="2026-03-01 09:00:00", iseffective=1, adorderid=7)
    rows = [dict(at, sessionid="s", requestmode=2, imei="a"), dict(at, sessionid="t", requestmode=2)]
    # Repeated clicks, one without a device and one without a time each stay a row.
    rows += [dict(at, sessionid="c", requestmode=3, imei="a")] * 2 + [dict(at, sessionid="d", requestmode=3)] * 2
    rows += [dict(at, sessionid="e", requestmode=3, imei="a", requestdate=None)] * 2
    ad_rows(spark, rows).write.parquet(f"{scratch}/log")
    found = P.click_attribution(spark.read.parquet(f"{scratch}/log"))
    assert sum("Relation [" in line and "requestmode" in line for line in _optimized(found)) == 1
    assert sorted(map(tuple, found.collect())) == [("c", 7, "s", 0)] * 2 + [("d", 7, None, None)] * 2 + [("e", 7, None, None)] * 2


def test_influence_solves_its_equation(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = {r.id: r.influence for r in people.person_influence(spark, folder).collect()}
    near = defaultdict(set)
    for a, b in spark.read.parquet(f"{folder}/person_links.parquet").select("src", "dst").collect():
        if a != b:
            near[a].add(b)
            near[b].add(a)
    alone = sum(r for v, r in found.items() if v not in near)
    for v, r in found.items():
        wanted = 0.15 / len(found) + 0.85 * (sum(found[u] / len(near[u]) for u in near[v]) + alone / len(found))
        assert r == pytest.approx(wanted, rel=1e-5)
    assert sum(found.values()) == pytest.approx(1, rel=1e-5)


def test_influence_of_small_graphs(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "id long")
    influence = lambda links: {r.id: round(r.influence, 6) for r in graphs.influence(ids, spark.createDataFrame(links, "src long, dst long")).collect()}
    assert influence([]) == influence([(1, 1)]) == dict.fromkeys([1, 2, 3], 0.333333)
    pair = influence([(1, 2), (2, 1), (1, 2)])
    assert pair[1] == pair[2] > pair[3] and sum(pair.values()) == pytest.approx(1, abs=1e-5)


def test_a_hub_has_loose_neighbours_and_a_ring_tight_ones(spark):
    pairs = [("hub", f"x{i:03}") for i in range(200)] + [("a", "b"), ("a", "c"), ("a", "d"), ("b", "c"), ("b", "d"), ("c", "d"), ("x000", "x001")]
    found = {r.id: tuple(r)[1:] for r in graphs.neighbour_closeness(spark.createDataFrame(pairs, "a string, b string")).collect()}
    assert found == dict.fromkeys("abcd", (3, 3, 1.0)) | {"hub": (200, 1, 1 / 19900), "x000": (2, 1, 1.0), "x001": (2, 1, 1.0)}


def test_changes_follow_from_the_profile_before(spark):
    tags = "tags array<struct<tag:string,weight:bigint>>"
    stored = spark.createDataFrame([("u", "1", [("a", 1), ("b", 0), ("b", 2)])], f"user_id string, day string, {tags}")
    batches = [("u", "1", 1, [("b", 2), ("c", 0), (None, 1)]), ("u", "1", 3, []), ("w", "1", 3, [("a", 5)])]
    found = profile_changes(stored, spark.createDataFrame(batches, f"user_id string, day string, upsert_no long, {tags}"))
    assert {tuple(r) for r in found.collect()} == {
        (1, "u", "1", "a", 1, None), (1, "u", "1", "c", None, 0), (3, "u", "1", "b", 2, None), (3, "u", "1", "c", 0, None), (3, "w", "1", "a", None, 5),
    }


def test_empty_log(spark):
    none = ad_rows(spark, [dict(sessionid="a")]).limit(0)
    jobs = [P.click_attribution, P.usage_sessions, P.returning_people, funnel_subtotals, unusual_win_prices]
    assert all(job(none).isEmpty() for job in jobs)
    assert funnel_subtotals(none.select("*").where(F.lit(False))).isEmpty()
