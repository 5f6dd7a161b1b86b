from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids, has_device_id, primary_user_id
from adlens.operators import tagging as G
from adlens.plans import apps as A
from adlens.plans import tags as P
from tests.helpers import ad_rows, duck_rows, rows_of


def _dict(spark, rows):
    return spark.createDataFrame(rows, "appid string, appname string")


def _stops(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word string")


def test_standard_tags_of_one_row(spark):
    row = dict(sessionid="s", adspacetype=3, adspacetypename="banner", adplatformproviderid=100002, appname="",
               appid="app1", client=2, networkmannername="WIFI", ispid=9, keywords="news|tv|news|the|ninechars",
               provincename="P1", cityname="", imei="x")
    tags = G.event_tag_rows(ad_rows(spark, [row]), _dict(spark, [("app1", "Reader")]), _stops(spark, ["the"]))
    got = sorted((r["tag"], r["weight"]) for r in tags.collect())
    want = sorted((t, 1) for t in ["LC03", "LNbanner", "CN100002", "APP Reader", "D00010002", "D00020001",
                                   "D00030004", "Knews", "Knews", "ZPP1", "ZC"])
    assert got == want


def test_tag_edge_cases(spark):
    rows = [
        dict(sessionid="a", adspacetype=0, adspacetypename=" ", adplatformproviderid=None, appname=None, appid="zz",
             client=None, networkmannername=" ", ispid=None, keywords=None, provincename="", cityname="C"),
        dict(sessionid="b", adspacetype=100, adspacetypename="x", adplatformproviderid=1, appname="其他", appid="app1",
             client=1, networkmannername="wifi", ispid=1, keywords="|NEWS| news|tv ", provincename=None, cityname=None),
    ]
    tags = G.event_tag_rows(ad_rows(spark, rows), _dict(spark, [("app1", "Reader")]), _stops(spark, ["NEWS", "tv "]))
    got = {}
    for r in tags.collect():
        got.setdefault(r["sessionid"], []).append(r["tag"])
    assert sorted(got["a"]) == sorted(["APP unknown", "D00010004", "D00030004"])
    assert sorted(got["b"]) == sorted(["LC100", "LNx", "CN1", "APP 其他", "D00010001", "D00020001", "D00030001", "K news"])


def test_user_ids_conventions(spark):
    rows = [
        dict(sessionid="1", openudid="o", androidid="a"),
        dict(sessionid="2"),
        dict(sessionid="3", imei=" "),
        dict(sessionid="4", imei="", mac=" \t", idfamd5="h"),
    ]
    df = ad_rows(spark, rows).where(has_device_id()).select("sessionid", primary_user_id().alias("p"),
                                                           all_user_ids().alias("ids"))
    got = {r["sessionid"]: (r["p"], r["ids"]) for r in df.collect()}
    assert got["1"] == ("OD：o", ["AD:a", "OU:o"])
    assert "2" not in got
    assert got["3"] == (None, ["TM: "])
    assert got["4"] == ("IDM：h", ["MC: \t", "IDM:h"])


def test_profiles_sum_and_drop_rows_without_key(spark):
    base = dict(adspacetype=1, client=1, ispid=1, appname="A", appid="x")
    rows = [dict(base, sessionid="1", imei="i1"), dict(base, sessionid="1", imei="i1"),
            dict(base, sessionid="2", imei=" "), dict(base, sessionid="3")]
    prof = G.user_profiles(ad_rows(spark, rows), _dict(spark, []), _stops(spark, []))
    got = {(r["user_id"], r["tag"]): r["weight"] for r in prof.collect()}
    assert set(u for u, _ in got) == {"TM：i1"}
    assert got[("TM：i1", "LC01")] == 2
    lines = [r["value"] for r in G.profile_text_lines(prof).collect()]
    assert lines == ["TM：i1,APP A,2,D00010001,2,D00030001,2,LC01,2"]


def test_top_tags_and_audience(spark):
    prof = spark.createDataFrame(
        [("u", "a", 3), ("u", "b", 3), ("u", "c", 1), ("v", "D00010001", 1), ("v", "D00020001", 2),
         ("w", "D00010001", 1), ("w", "D00020001", 0)], "user_id string, tag string, weight bigint")
    top = [(r["rank"], r["tag"]) for r in G.top_tags_per_user(prof, 2).where("user_id = 'u'").orderBy("rank").collect()]
    assert top == [(1, "a"), (2, "b")]
    assert [r["user_id"] for r in G.audience(prof, P.ANDROID_ON_WIFI).collect()] == ["v"]


WITH_REFERENCE_SQL = [
    (P.primary_user_ids, P.PRIMARY_USER_IDS_SQL),
    (P.all_user_ids, P.ALL_USER_IDS_SQL),
    (P.event_tags, P.EVENT_TAGS_SQL),
    (P.keyword_tags, P.KEYWORD_TAGS_SQL),
    (P.user_profiles_text, P.USER_PROFILES_SQL),
    (P.app_tags_compact, P.APP_TAGS_COMPACT_SQL),
    (P.device_tags_weighted, P.DEVICE_TAGS_WEIGHTED_SQL),
    (P.location_tags_independent, P.LOCATION_TAGS_INDEPENDENT_SQL),
    (P.top_keywords, P.TOP_KEYWORDS_SQL),
    (P.audience_by_tags, P.AUDIENCE_BY_TAGS_SQL),
    (P.tag_reach, P.TAG_REACH_SQL),
    (P.top_tags_per_user, P.TOP_TAGS_PER_USER_SQL),
    (P.custom_tag_rule_profiles, P.CUSTOM_TAG_RULE_PROFILES_SQL),
    (P.user_profiles_with_districts, P.USER_PROFILES_WITH_DISTRICTS_SQL),
    (A.app_dictionary, A.APP_DICTIONARY_SQL),
    (A.app_dictionary_tagging, A.APP_DICTIONARY_TAGGING_SQL),
    (A.stop_word_set, A.STOP_WORD_SET_SQL),
    (A.publish_app_dictionary, A.PUBLISH_APP_DICTIONARY_SQL),
    (A.funnel_by_app_resolved_text, A.FUNNEL_BY_APP_RESOLVED_SQL),
    (A.funnel_by_app_lookup_text, A.FUNNEL_BY_APP_LOOKUP_SQL),
    (A.funnel_by_app_union, A.FUNNEL_BY_APP_UNION_SQL),
    (A.unresolved_app_ids, A.UNRESOLVED_APP_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", WITH_REFERENCE_SQL, ids=[j.__name__ for j, _ in WITH_REFERENCE_SQL])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tag_jobs_match_reference_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    df = job(spark, tables)
    assert rows_of(df) == duck_rows(tables, sql, df.columns)


def test_custom_rule_adds_tags(spark, sf001):
    base = P.user_profiles_text(spark, sf001)
    custom = P.custom_tag_rule_profiles(spark, sf001)
    extra = custom.join(base, ["user_id", "tag"], "left_anti")
    assert extra.where(~F.col("tag").rlike("^H[0-9]{2}$")).count() == 0
    assert extra.count() > 0
    assert base.join(custom, ["user_id", "tag", "weight"], "left_anti").count() == 0


def test_district_rule_adds_district_names(spark, sf001):
    base = P.user_profiles_text(spark, sf001)
    extended = P.user_profiles_with_districts(spark, sf001)
    extra = extended.join(base, ["user_id", "tag"], "left_anti")
    names = spark.read.parquet(f"{sf001}/district_dict.parquet").select(
        F.explode(F.split("business", ";")).alias("tag"))
    assert extra.count() > 0
    assert extra.join(names, "tag", "left_anti").count() == 0
