from __future__ import annotations

import random

import pytest

from adlens.operators import components
from adlens.operators.components import connected_components
from adlens.operators.identity import device_components, identity_vertices, shared_device_ids, unified_profiles
from adlens.plans import identity as P
from tests.helpers import ad_rows, duck_rows, rows_of


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def _run(spark, vertices, edges):
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    v = spark.createDataFrame([(x,) for x in vertices], "id bigint")
    return {r["id"]: r["component"] for r in connected_components(e, v).collect()}


def test_golden_graph(spark):
    vertices = [1, 2, 5, 6, 7, 9, 16, 21, 44, 133, 138, 158]
    edges = [(1, 133), (2, 133), (9, 133), (6, 133), (6, 138), (21, 138), (16, 138), (44, 138), (5, 158), (7, 158)]
    got = _run(spark, vertices, edges)
    assert {v for v, c in got.items() if c == 1} == {1, 2, 6, 9, 16, 21, 44, 133, 138}
    assert {v for v, c in got.items() if c == 5} == {5, 7, 158}


def test_isolated_self_loops_duplicates_path_and_hub(spark):
    path = [(i, i + 1) for i in range(100, 400)]
    hub = [(1000, j) for j in range(1001, 1300)] + [(j, 1000) for j in range(1001, 1020)]
    edges = path + hub + [(5, 5), (7, 8), (8, 7), (7, 8)]
    vertices = list(range(100, 401)) + list(range(1000, 1300)) + [5, 6, 7, 8]
    got = _run(spark, vertices, edges)
    assert got == union_find(vertices, edges)
    assert got[6] == 6 and got[5] == 5 and got[400] == 100 and got[1299] == 1000


def test_no_edges(spark):
    assert _run(spark, [3, 1], []) == {1: 1, 3: 3}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_agree_with_union_find(spark, seed):
    rnd = random.Random(seed)
    vertices = list(range(400))
    edges = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(rnd.choice([150, 300, 600]))]
    assert _run(spark, vertices, edges) == union_find(vertices, edges)


def test_finished_components_leave_the_later_rounds(spark, monkeypatch):
    path = [(i, i + 1) for i in range(1000, 1040)]
    pairs = [(2 * i, 2 * i + 1) for i in range(200)]
    read, large_star = [], components._large_star
    monkeypatch.setattr(components, "_large_star", lambda e: read.append(e.count()) or large_star(e))
    vertices = [v for edge in path + pairs for v in edge]
    assert _run(spark, vertices, path + pairs) == union_find(vertices, path + pairs)
    assert read[0] == 240 and len(read) > 1 and max(read[1:]) <= 40


def test_string_ids_and_unified_profiles(spark):
    # rows (imei=1, mac=2), (mac=2, idfa=3), (idfa=3), (imei=4), each tagged alike
    base = dict(adspacetype=1, client=1, ispid=1, appname="A", appid="x")
    rows = [dict(base, sessionid="a", imei="1", mac="2"), dict(base, sessionid="b", mac="2", idfa="3"),
            dict(base, sessionid="c", idfa="3"), dict(base, sessionid="d", imei="4"),
            dict(base, sessionid="e", imei="Aa"), dict(base, sessionid="f", imei="BB")]
    events = ad_rows(spark, rows)
    comps = {r["id"]: r["component"] for r in device_components(events).collect()}
    assert comps == {"TM:1": "ID:3", "MC:2": "ID:3", "ID:3": "ID:3", "TM:4": "TM:4", "TM:Aa": "TM:Aa", "TM:BB": "TM:BB"}
    dictionary = spark.createDataFrame([], "appid string, appname string")
    stops = spark.createDataFrame([], "word string")
    prof = {(r["user_id"], r["tag"]): r["weight"] for r in unified_profiles(events, dictionary, stops).collect()}
    assert prof[("ID:3", "LC01")] == 3
    assert prof[("ID:3", "TM:1")] == 0 and prof[("ID:3", "MC:2")] == 0 and prof[("ID:3", "ID:3")] == 0
    assert prof[("TM:4", "LC01")] == 1 and prof[("TM:4", "TM:4")] == 0
    total = sum(w for w in prof.values())
    assert total == 6 * 4  # four tags per row, weight conserved


def test_identity_vertices_payload_on_first_id(spark):
    rows = [dict(sessionid="a", imei="1", mac="2", adspacetype=2, client=1, ispid=1, appname="A",
                 keywords="abc|the|abc")]
    v = identity_vertices(ad_rows(spark, rows), spark.createDataFrame([], "appid string, appname string"),
                          spark.createDataFrame([("the",)], "word string"))
    got = {r["pos"]: (r["id"], [(t["tag"], t["weight"]) for t in r["tags"]]) for r in v.collect()}
    assert got[1] == ("MC:2", [])
    assert got[0] == ("TM:1", [("APP A", 1), ("D00010001", 1), ("D00030001", 1), ("Kabc", 1), ("Kabc", 1),
                               ("LC02", 1), ("MC:2", 0), ("TM:1", 0)])


WITH_REFERENCE_SQL = [
    (P.identity_edges, P.IDENTITY_EDGES_SQL),
    (P.device_identity_components, P.DEVICE_IDENTITY_COMPONENTS_SQL),
    (P.person_components, P.PERSON_COMPONENTS_SQL),
    (P.person_component_members, P.PERSON_COMPONENT_MEMBERS_SQL),
    (P.profile_rollup, P.PROFILE_ROLLUP_SQL),
    (P.shared_device_ids, P.SHARED_DEVICE_IDS_SQL),
    (P.component_sizes, P.COMPONENT_SIZES_SQL),
    (P.identity_vertices, P.IDENTITY_VERTICES_SQL),
    (P.unified_profiles, P.UNIFIED_PROFILES_SQL),
    (P.daily_unified_profiles, P.DAILY_UNIFIED_PROFILES_SQL),
    (P.daily_profiles_replace_day, P.DAILY_PROFILES_REPLACE_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", WITH_REFERENCE_SQL, ids=[j.__name__ for j, _ in WITH_REFERENCE_SQL])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_jobs_match_reference_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    df = job(spark, tables)
    assert rows_of(df) == duck_rows(tables, sql, df.columns)


def test_unified_profiles_conserve_weight(spark, sf001):
    from pyspark.sql import functions as F

    from adlens.functions.ids import all_user_ids
    from adlens.operators.tagging import event_tag_rows
    from adlens.plans.apps import tagging_dictionary
    from adlens.sources.tables import read_ad_log, read_table

    prof = P.unified_profiles(spark, sf001)
    with_ids = read_ad_log(spark, sf001).where(F.size(all_user_ids()) > 0)
    tags = event_tag_rows(with_ids, tagging_dictionary(spark, sf001), read_table(spark, sf001, "stop_words"))
    assert prof.groupBy().sum("weight").first()[0] == tags.count()
    assert prof.groupBy("user_id", "tag").count().where("count > 1").count() == 0


def test_the_edges_of_a_hub_are_split_over_tasks(spark, scratch):
    from adlens.operators.components import _large_star

    spark.range(1, 60_000).selectExpr("1L a", "id + 1 b").union(spark.sql("select 0L, 1L")).repartition(8).write.parquet(scratch + "/edges")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        linked = _large_star(spark.read.parquet(scratch + "/edges"))
        assert {r.a for r in linked.collect()} == {0}
        assert "skew=true" in linked._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_repeated_partners_do_not_make_an_id_shared(spark):
    # "few" meets 3 other IDs in 6 different sets, "many" meets 4; one row comes twice
    few = [dict(imei="few", mac=m, idfa=i) for m in (None, "1", "2") for i in (None, "3")]
    many = [dict(imei="many", mac=m, idfa=i) for m in (None, "5", "6") for i in (None, "7", "8")]
    found = shared_device_ids(ad_rows(spark, few + many + many[:2]), 4)
    assert [tuple(r) for r in found.collect()] == [("TM:many", 4, 11)]


def test_upserted_day_builds_new_profiles_once(spark, scratch):
    from pyspark.sql import functions as F

    profile = "user_id string, day string, tags array<struct<tag:string,weight:bigint>>"
    old = [("a", "1", [("x", 1)]), ("b", "1", [("x", 1)]), ("b", "1", [("y", 1)]), (None, "1", None), ("a", "2", [("z", 1)])]
    spark.createDataFrame([("a", "n"), ("c", "n")], "user_id string, tag string").write.parquet(f"{scratch}/new")
    new = spark.read.parquet(f"{scratch}/new").groupBy("user_id").agg(F.collect_list(F.struct("tag", F.lit(2).cast("bigint").alias("weight"))).alias("tags"))
    merged = P.merged_profile_store(spark.createDataFrame(old, profile), new, "1", replace_day=False)
    wanted = spark.createDataFrame([("a", "1", [("n", 2)]), ("c", "1", [("n", 2)]), *old[1:]], profile)
    assert rows_of(merged) == rows_of(wanted)
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
