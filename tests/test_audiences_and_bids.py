"""Local audiences and bid curves: against reference SQL and on rows made up for the tests."""

from __future__ import annotations

import math

import pytest

from adlens.functions.geo import cell_centre, sphere_distance
from adlens.operators.bids import bid_win_curve
from adlens.operators.geo import geofence_audience
from adlens.plans import geo, reports
from pyspark.sql import functions as F
from tests.helpers import ad_rows, duck_rows, rows_of

JOBS = [(geo.geofence_audience, geo.GEOFENCE_AUDIENCE_SQL), (reports.bid_win_curve, reports.BID_WIN_CURVE_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_reference_sql(spark, data_root, job, sql, folder):
    found = job(spark, f"{data_root}/{folder}")
    rows = rows_of(found)
    assert rows and rows == duck_rows(f"{data_root}/{folder}", sql, found.columns)


def test_a_cell_centre_lies_in_the_middle_of_its_cell(spark):
    lat, long = cell_centre("geohash")
    cells = spark.createDataFrame([("wx4g0ec1",), ("wx4g0ec",), ("wx4g0eca",), ("WX4G0EC1",), (None,)], "geohash string")
    first, *others = cells.select(lat.alias("lat"), long.alias("long")).collect()
    assert (round(first["lat"], 3), round(first["long"], 3)) == (39.923, 116.391)
    assert all(row["lat"] is None and row["long"] is None for row in others)


def test_distance_of_a_degree_of_latitude(spark):
    away = sphere_distance(F.lit(30.0), F.lit(100.0), F.lit(31.0), F.lit(100.0))
    assert spark.range(1).select(away).first()[0] == pytest.approx(math.pi * 6371000 / 180)


def test_a_row_near_two_centres_of_a_district_counts_once(spark):
    districts = spark.createDataFrame([("wx4g0ec1", "CBD;;Park"), ("wx4g0ec2", "CBD;"), ("wx4g0ec3", " "), ("bad", "CBD")], "geohash string, business string")
    degree = math.degrees(1 / 6371000)
    rows = [
        dict(imei="a", lat="39.9232", long="116.3906"),
        dict(imei="a", lat=str(39.9232 + 2900 * degree), long="116.3906"),
        dict(imei="b", lat=str(39.9232 + 3200 * degree), long="116.3906"),
        dict(imei="c", lat="39.9232", long=str(116.3906 - 2900 * degree / math.cos(math.radians(39.9232)))),
        dict(lat="39.9232", long="116.3906"),
        dict(imei="d", lat=None, long="116.3906"),
    ]
    found = {(r["business"], r["user_id"]): r["events"] for r in geofence_audience(ad_rows(spark, rows), districts).collect()}
    assert found == {(name, f"TM：{user}"): n for name in ("CBD", "", "Park") for user, n in (("a", 2), ("c", 1))}


def bids(*won_by_price: tuple[float, int | None], platform: int | None = 1) -> list[dict]:
    return [dict(adplatformproviderid=platform, iseffective=1, isbilling=1, isbid=1, bidprice=price, iswin=won) for price, won in won_by_price]


def test_prices_with_falling_or_equal_chances_share_a_step(spark):
    rows = bids((1.0, 0), (2.0, 1), (3.0, None), (4.0, 1), (5.0, 0), (6.0, 1), (math.nan, 1), (0.0, 1), (-1.0, 1)) + bids((float("inf"), 0), platform=None)
    found = sorted(bid_win_curve(ad_rows(spark, rows)).collect(), key=lambda r: (r[0] is None, r["step"]))
    assert [tuple(r) for r in found] == [
        (1, 1, 1.0, 1.0, 1, 0, 0.0),
        (1, 2, 2.0, 5.0, 4, 2, 0.5),
        (1, 3, 6.0, 6.0, 1, 1, 1.0),
        (None, 1, math.inf, math.inf, 1, 0, 0.0),
    ]


def test_no_bids_give_no_steps(spark):
    assert bid_win_curve(ad_rows(spark, [dict(imei="a")])).collect() == []
