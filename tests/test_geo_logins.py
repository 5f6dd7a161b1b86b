from __future__ import annotations

import datetime as dt

import pytest

from adlens.operators import geo as G
from adlens.operators import logins as L
from adlens.operators.joins import upsert_lookup
from adlens.plans import geo as PG
from adlens.plans import logins as PL
from tests.helpers import ad_rows, duck_rows, rows_of

TS = dt.datetime(2026, 3, 9, 12, 0, 0)


def _replies(spark, rows):
    return spark.createDataFrame([(la, lo, st, body, TS) for la, lo, st, body in rows],
                                 "lat string, long string, http_status int, body string, fetched_at timestamp")


def test_reply_business_extraction(spark):
    rows = [
        ("1", "1", 200, '{"status":0,"result":{"business":"A,B","pois":[]}}'),
        ("2", "2", 200, 'renderReverse&&renderReverse({"status":0,"result":{"business":"A,B","pois":[]}})'),
        ("3", "3", 200, '{"status":0,"result":{"business":"","pois":[{"tag":"food;cafe"},{"tag":""},'
                        '{"tag":"food;bar"},{"tag":"food;bar"}]}}'),
        ("4", "4", 500, '{"status":0,"result":{"business":"X","pois":[]}}'),
        ("5", "5", 200, '{"status":1,"result":{"business":"X","pois":[]}}'),
        ("6", "6", 200, 'renderReverse&&renderReverse({"status":0,"result":{"busi'),
        ("7", "7", 200, ""),
        ("8", "8", 200, '{"status":0}'),
    ]
    got = {r["lat"]: r["business"] for r in G.extract_business_districts(_replies(spark, rows)).collect()}
    assert got == {"1": "A;B", "2": "A;B", "3": "food;bar;food;cafe", "4": "", "5": "", "6": "", "7": "", "8": ""}


def test_district_dictionary_prefers_names_and_upserts(spark):
    events = ad_rows(spark, [dict(sessionid="a", lat="3", long="73"), dict(sessionid="b", lat="3.0", long="73"),
                             dict(sessionid="c", lat="54", long="136"), dict(sessionid="d", lat="2.9", long="73")])
    replies = _replies(spark, [("3", "73", 200, '{"status":0,"result":{"business":"Z","pois":[]}}'),
                               ("3.0", "73", 500, "")])
    new = {r["geohash"]: r["business"] for r in G.build_district_dictionary(events, replies).collect()}
    assert new == {"t8ecj4hu": "Z", "z18eny2h": ""}
    old = spark.createDataFrame([("t8ecj4hu", "OLD"), ("zzzzzzzz", "KEEP")], "geohash string, business string")
    merged = {r["geohash"]: r["business"] for r in upsert_lookup(old, G.build_district_dictionary(events, replies),
                                                                    "geohash").collect()}
    assert merged == {"t8ecj4hu": "Z", "z18eny2h": "", "zzzzzzzz": "KEEP"}


def test_business_tags_and_counts(spark):
    events = ad_rows(spark, [dict(sessionid="a", lat="3", long="73"), dict(sessionid="b", lat="3", long="73"),
                             dict(sessionid="c", lat="54", long="136"), dict(sessionid="d", lat="x", long="73")])
    districts = spark.createDataFrame([("t8ecj4hu", "A;;B;"), ("z18eny2h", " ")], "geohash string, business string")
    tags = sorted((r["sessionid"], r["tag"]) for r in G.business_district_tags(events, districts).collect())
    assert tags == [("a", ""), ("a", "A"), ("a", "B"), ("b", ""), ("b", "A"), ("b", "B")]
    counts = {r["business"]: r["events"] for r in G.events_by_business_district(events, districts).collect()}
    assert counts == {"A": 2, "B": 2, " ": 1}
    attached = {r["sessionid"]: (r["geohash"], r["business"]) for r in G.event_business_districts(events, districts).collect()}
    assert attached["d"] == (None, None) and attached["a"] == ("t8ecj4hu", "A;;B;")


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_login_parsing_sets_aside_malformed_lines(spark):
    # made-up login records for the test
    lines = ['{"terminal":"ios","province":"P","status":1,"money":"10"}', "", "   ", '{"terminal":"ios",',
             '  {"terminal":" IOS","status":"1","amount":5}  ', "[1,2]", '{"terminal":"ios","province":"P","status":1,"money":"10"}',
             '{"terminal":"web"} trailing']
    df = _lines(spark, lines)
    parsed = [tuple(r) for r in L.parse_login_lines(df).collect()]
    assert sorted(parsed, key=str) == sorted([("ios", "P", "1", "10", None), (" IOS", None, "1", None, "5"),
                                              ("ios", "P", "1", "10", None)], key=str)
    assert L.malformed_login_lines(df).count() == 5


def test_payment_totals(spark):
    def logins(rows):
        return spark.createDataFrame(rows, "terminal string, province string, status string, money string, amount string")

    rows = [(None, None, "1", "10", None), (None, None, "1", None, "5"), (None, None, "1", "7", "3"),
            (None, None, "0", "99", None)]
    assert L.payment_total(logins(rows)).first()[0] == 25.0
    assert L.payment_total_first_present(logins(rows)).first()[0] == 22
    one = [(None, None, "1", "10", None)]
    assert L.payment_total(logins(one)).first()[0] is None
    assert L.payment_total_first_present(logins(one)).first()[0] == 10
    odd = [(None, None, " 1", "5", None), (None, None, "1", " ", "4"), (None, None, "1", "1e2", "3"),
           (None, None, "1", "2147483648", None), (None, None, "1", "+6", None)]
    assert L.payment_total_first_present(logins(odd)).first()[0] == 4 + 0 + 0 + 6
    assert L.payment_total_first_present(logins([])).first()[0] == 0


def test_top_provinces_ties_and_null(spark):
    rows = [(None, p, "1", None, None) for p in ["b", "a", "a", "b", None, None, "c"]]
    df = spark.createDataFrame(rows, "terminal string, province string, status string, money string, amount string")
    assert [tuple(r) for r in L.top_provinces(df, 2).collect()] == [(None, 2), ("a", 2)]


WITH_REFERENCE_SQL = [
    (PG.distinct_coordinates, PG.DISTINCT_COORDINATES_SQL),
    (PG.geo_cells, PG.GEO_CELLS_SQL),
    (PG.event_counts_by_cell, PG.EVENT_COUNTS_BY_CELL_SQL),
    (PG.event_business_districts, PG.EVENT_BUSINESS_DISTRICTS_SQL),
    (PG.events_by_business_district, PG.EVENTS_BY_BUSINESS_DISTRICT_SQL),
    (PL.login_terminal_counts, PL.LOGIN_TERMINAL_COUNTS_SQL),
    (PL.login_top_provinces, PL.LOGIN_TOP_PROVINCES_SQL),
    (PL.login_payment_total_first_present, PL.LOGIN_PAYMENT_TOTAL_FIRST_PRESENT_SQL),
    (PL.login_payment_total, PL.LOGIN_PAYMENT_TOTAL_SQL),
    (PL.parse_login_lines, PL.PARSE_LOGIN_LINES_SQL),
    (PL.malformed_login_lines, PL.MALFORMED_LOGIN_LINES_SQL),
    (PG.extract_business_districts, PG.EXTRACT_BUSINESS_DISTRICTS_SQL),
    (PG.build_district_dictionary, PG.BUILD_DISTRICT_DICTIONARY_SQL),
    (PG.business_district_tags, PG.BUSINESS_DISTRICT_TAGS_SQL),
]


@pytest.mark.parametrize("job,sql", WITH_REFERENCE_SQL, ids=[j.__name__ for j, _ in WITH_REFERENCE_SQL])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_geo_and_login_jobs_match_reference_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    df = job(spark, tables)
    assert rows_of(df) == duck_rows(tables, sql, df.columns)
