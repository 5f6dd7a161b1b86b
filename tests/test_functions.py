from __future__ import annotations

from adlens.functions.geo import in_box, with_geohash
from adlens.functions.numbers import decimal_number, lenient_double, lenient_int, strict_int
from adlens.functions.text import is_blank, is_empty, split_drop_trailing, utf16_length


def test_blank_and_empty(spark):
    values = [None, "", " ", "\t", "　", " ", "a", " a "]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = {r["s"]: (r["b"], r["e"]) for r in df.select("s", is_blank("s").alias("b"), is_empty("s").alias("e")).collect()}
    assert got[None] == (True, True)
    assert got[""] == (True, True)
    assert got[" "] == (True, False)
    assert got["\t"] == (True, False)
    assert got["　"] == (True, False)  # ideographic space is whitespace
    assert got[" "] == (False, False)  # no-break space is not
    assert got["a"] == (False, False)
    assert got[" a "] == (False, False)


def test_int_and_double_parsing(spark):
    ints = ["12", "+7", "-3", "", " 12", "1.5", "abc", "2147483648", "５", "0x1", "5\r"]
    df = spark.createDataFrame([(v,) for v in ints], "s string")
    got = dict(df.select("s", lenient_int("s").alias("i")).collect())
    assert got == {"12": 12, "+7": 7, "-3": -3, "": 0, " 12": 0, "1.5": 0, "abc": 0, "2147483648": 0, "５": 0,
                   "0x1": 0, "5\r": 0}
    doubles = [" 12", "1e3", "1.5d", "", "abc", "1,5"]
    df = spark.createDataFrame([(v,) for v in doubles], "s string")
    got = dict(df.select("s", lenient_double("s").alias("d")).collect())
    assert got == {" 12": 12.0, "1e3": 1000.0, "1.5d": 1.5, "": 0.0, "abc": 0.0, "1,5": 0.0}


def test_decimal_number_and_strict_int(spark):
    df = spark.createDataFrame([(v,) for v in ["1", " 1", "1e2", "abc", "", None, "12.5", "1.5d", "NaN"]], "s string")
    got = {r["s"]: (r["d"], r["i"]) for r in df.select("s", decimal_number("s").alias("d"), strict_int("s").alias("i")).collect()}
    assert got["1"] == (1.0, 1)
    assert got[" 1"] == (1.0, None)
    assert got["1e2"] == (100.0, None)
    assert got["abc"] == (None, None)
    assert got[""] == (None, None)
    assert got[None] == (None, None)
    assert got["12.5"] == (12.5, None)
    assert got["1.5d"] == (None, None)
    assert got["NaN"] == (None, None)


def test_utf16_length_counts_emoji_twice(spark):
    df = spark.createDataFrame([("abc",), ("纪录片",), ("a\U0001F600",), ("",)], "s string")
    got = dict(df.select("s", utf16_length("s").alias("n")).collect())
    assert got == {"abc": 3, "纪录片": 3, "a\U0001F600": 3, "": 0}


def test_split_drop_trailing(spark):
    df = spark.createDataFrame([("A;;B;",), (";;;",), ("A",), ("; ",)], "s string")
    got = dict(df.select("s", split_drop_trailing("s", ";").alias("a")).collect())
    assert got == {"A;;B;": ["A", "", "B"], ";;;": [], "A": ["A"], "; ": ["", " "]}


def test_geohash_known_cells(spark):
    points = [("3", "73"), ("54", "136"), ("57.64911", "10.40744"), ("2.9", "73"), ("3", ""), (" 31.2", "121.5")]
    df = spark.createDataFrame(points, "lat string, long string")
    got = {(r["lat"], r["long"]): r["geohash"] for r in with_geohash(df, in_box_only=False).collect()}
    assert got[("3", "73")] == "t8ecj4hu"
    assert got[("54", "136")] == "z18eny2h"
    assert got[("57.64911", "10.40744")] == "u4pruydq"
    assert got[("3", "")] is None
    boxed = {(r["lat"], r["long"]): r["geohash"] for r in with_geohash(df).collect()}
    assert boxed[("2.9", "73")] is None
    assert boxed[("57.64911", "10.40744")] is None
    assert boxed[(" 31.2", "121.5")] is not None
    flags = dict(((r["lat"], r["long"]), r["b"]) for r in df.select("lat", "long", in_box().alias("b")).collect())
    assert flags[("3", "73")] and flags[("54", "136")] and not flags[("2.9", "73")] and not flags[("3", "")]


def test_geohash_matches_bisection(spark):
    import random

    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"

    def bisect(lat, lon):
        lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
        bits = []
        for i in range(40):
            if i % 2 == 0:
                mid = (lon_lo + lon_hi) / 2
                bits.append(1 if lon >= mid else 0)
                lon_lo, lon_hi = (mid, lon_hi) if lon >= mid else (lon_lo, mid)
            else:
                mid = (lat_lo + lat_hi) / 2
                bits.append(1 if lat >= mid else 0)
                lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
        return "".join(alphabet[int("".join(map(str, bits[i:i + 5])), 2)] for i in range(0, 40, 5))

    rnd = random.Random(7)
    pts = [(f"{rnd.uniform(3, 54):.6f}", f"{rnd.uniform(73, 136):.6f}") for _ in range(300)]
    df = spark.createDataFrame(pts, "lat string, long string")
    for r in with_geohash(df).collect():
        assert r["geohash"] == bisect(float(r["lat"]), float(r["long"])), r


def test_keyword_candidates_keep_repeats(spark):
    from adlens.functions.tags import keyword_candidates

    df = spark.createDataFrame([("news|tv|news||the|ninechars|a\U0001F600b|",), (None,)], "keywords string")
    got = [r["k"] for r in df.select(keyword_candidates().alias("k")).collect()]
    assert got[0] == ["news", "news", "the", "a\U0001F600b"]
    assert got[1] == []
