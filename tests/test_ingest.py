from __future__ import annotations

from adlens.sources.ingest import ingest_to_parquet, parse_ad_log_lines, read_raw_log
from adlens.sources.schema import AD_LOG_COLUMNS, AD_LOG_FIELD_COUNT


def _line(overrides: dict[int, str] | None = None, n: int = AD_LOG_FIELD_COUNT) -> str:
    fields = [""] * n
    fields[0] = "s1"
    for i, v in (overrides or {}).items():
        fields[i] = v
    return ",".join(fields)


def _parse(spark, lines):
    return parse_ad_log_lines(spark.createDataFrame([(x,) for x in lines], "line string"))


def test_short_empty_and_comma_only_lines_are_dropped(spark):
    lines = [_line(n=84), "", "," * 84, "a" + "," * 84, _line(n=86)]
    out = _parse(spark, lines).collect()
    assert [r["sessionid"] for r in out] == ["a", "s1"]
    a = out[0]
    assert a["requestmode"] == 0 and a["winprice"] == 0.0 and a["appname"] == ""


def test_quotes_mean_nothing(spark):
    title = AD_LOG_COLUMNS.index(("title", "string"))
    line = _line({title: '"big'}) .replace('"big', '"big, sale"')
    out = _parse(spark, [line]).collect()[0]
    assert out["title"] == '"big'
    assert out["keywords"] == ' sale"'


def test_lenient_numbers(spark):
    rm = [n for n, _ in AD_LOG_COLUMNS].index("requestmode")
    wp = [n for n, _ in AD_LOG_COLUMNS].index("winprice")
    cases = [("12", " 12", 12, 12.0), ("+7", "1e3", 7, 1000.0), ("-3", "1.5d", -3, 1.5), ("1.5", "", 0, 0.0),
             ("abc", "abc", 0, 0.0), ("2147483648", "NaN", 0, None)]
    lines = [_line({0: f"s{i}", rm: a, wp: b}) for i, (a, b, _, _) in enumerate(cases)]
    out = {r["sessionid"]: r for r in _parse(spark, lines).collect()}
    for i, (_, _, want_i, want_d) in enumerate(cases):
        assert out[f"s{i}"]["requestmode"] == want_i
        if want_d is not None:
            assert out[f"s{i}"]["winprice"] == want_d


def test_one_carriage_return_belongs_to_the_line_end(spark, scratch):
    """As in a text file with Windows line ends; a second one breaks the last number."""
    lines = [_line({AD_LOG_FIELD_COUNT - 1: "5" + end}) for end in ("", "\r", "\r\r")]
    assert [r["mediatype"] for r in _parse(spark, lines).collect()] == [5, 5, 0]
    with open(f"{scratch}/log.txt", "w", newline="") as f:
        f.write(lines[0] + "\r\n")
    assert parse_ad_log_lines(read_raw_log(spark, f"{scratch}/log.txt")).first()["mediatype"] == 5


def test_round_trip_bzip2(spark, scratch):
    import bz2

    lines = [_line({0: f"s{i}", 8: str(i % 4)}) for i in range(50)] + ["", "bad,line"]
    raw = f"{scratch}/raw"
    import os

    os.makedirs(raw)
    with bz2.open(f"{raw}/part.bz2", "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    ingest_to_parquet(spark, raw, f"{scratch}/out")
    back = spark.read.parquet(f"{scratch}/out")
    assert back.count() == 50
    assert [f.name for f in back.schema.fields] == [n for n, _ in AD_LOG_COLUMNS]
    assert sorted(r["requestmode"] for r in back.select("requestmode").collect()) == sorted(i % 4 for i in range(50))


def test_ingest_of_the_line_table(spark, sf001):
    from adlens.plans.ingest import ingest_ad_log_lines

    df = ingest_ad_log_lines(spark, sf001)
    assert df.count() > 0
    assert df.where("sessionid IS NULL OR requestmode IS NULL OR winprice IS NULL").count() == 0


def test_ingest_matches_reference_sql(spark, data_root):
    from adlens.plans.ingest import INGEST_AD_LOG_LINES_SQL, ingest_ad_log_lines
    from tests.helpers import duck_rows, rows_of

    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        df = ingest_ad_log_lines(spark, tables)
        assert rows_of(df) == duck_rows(tables, INGEST_AD_LOG_LINES_SQL, df.columns)
