from __future__ import annotations

import json
import os
import shutil

from pyspark.sql import functions as F

from adlens.functions.funnel import MEASURES
from adlens.operators import reports as R
from adlens.plans import apps as PA
from adlens.plans import identity as PI
from adlens.plans import reports as PR
from adlens.sources import sinks
from adlens.streaming import jobs as S
from adlens.streaming import running
from tests.helpers import ad_rows, rows_of


def test_report_table_appends_on_rerun(spark, sf001, scratch):
    PR.run_report_table(spark, sf001, "rpt_ll", scratch)
    PR.run_report_table(spark, sf001, "rpt_ll", scratch)
    back = spark.read.parquet(f"{scratch}/rpt_ll")
    once = PR.funnel_by_region_report(spark, sf001)
    assert back.count() == 2 * once.count()
    assert rows_of(back.distinct()) == rows_of(once)


def test_json_lines_keep_order(spark, sf001, scratch):
    PR.run_region_count_json(spark, sf001, f"{scratch}/json")
    files = sorted(f for f in os.listdir(f"{scratch}/json") if f.endswith(".json"))
    rows = [json.loads(line) for f in files for line in open(f"{scratch}/json/{f}", encoding="utf-8")]
    cts = [r["ct"] for r in rows]
    assert cts == sorted(cts, reverse=True)
    assert all(set(r) == {"ct", "provincename", "cityname"} for r in rows)
    assert len(rows) == PR.region_count_report(spark, sf001).count()


def test_text_lines_format(spark, scratch):
    df = ad_rows(spark, [dict(provincename=None, cityname="c", requestmode=1, processnode=1)])
    rep = R.funnel_report(df, ["provincename", "cityname"], "exclusive", True)
    line = sinks.report_text_lines(rep, ["provincename", "cityname"]).first()["value"]
    assert line == "null,c,1.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0"
    tsv = sinks.tsv_lines(R.region_counts(df), ["ct", "provincename", "cityname"]).first()["value"]
    assert tsv == "1\tnull\tc"


def test_publish_lookup_versions(spark, sf001, scratch):
    root = f"{scratch}/lookup"
    v1 = PA.run_publish_app_dictionary(spark, sf001, root)
    first = rows_of(sinks.read_latest(spark, root))
    v2 = PA.run_publish_app_dictionary(spark, sf001, root)
    assert (v1, v2) == (1, 2)
    assert rows_of(sinks.read_latest(spark, root)) == first == rows_of(PA.publish_app_dictionary(spark, sf001))
    assert rows_of(spark.read.parquet(f"{root}/v=0")) == rows_of(spark.read.parquet(f"{sf001}/app_lookup.parquet"))


def test_profile_store_upsert_and_replace(spark, sf001, scratch):
    root = f"{scratch}/store"
    PI.run_daily_profiles(spark, sf001, root)
    after = rows_of(sinks.read_profile_store(spark, root))
    assert after == rows_of(PI.daily_unified_profiles(spark, sf001))
    PI.run_daily_profiles(spark, sf001, root)
    assert rows_of(sinks.read_profile_store(spark, root)) == after
    root2 = f"{scratch}/store2"
    PI.run_daily_profiles(spark, sf001, root2, replace_day=True)
    assert rows_of(sinks.read_profile_store(spark, root2)) == rows_of(PI.daily_profiles_replace_day(spark, sf001))
    other_days = sinks.read_profile_store(spark, root).where(F.col("day") != PI.PROFILE_DAY)
    stored = spark.read.parquet(f"{sf001}/profile_days.parquet").where(F.col("day") != PI.PROFILE_DAY)
    assert rows_of(other_days.select("user_id", "day", "tags")) == rows_of(stored.select("user_id", "day", "tags"))


def _split_ad_log(spark, sf001, folder):
    """Write the ad log as two files of a table folder, returning both halves."""
    src = spark.read.parquet(f"{sf001}/ad_log.parquet")
    first, second = src.where("sessionid < '8'"), src.where("sessionid >= '8' OR sessionid IS NULL")
    first.coalesce(1).write.parquet(f"{folder}/part1")
    second.coalesce(1).write.parquet(f"{folder}/part2")
    os.makedirs(f"{folder}/tables/ad_log.parquet")
    return first, second


def _move_files(src, dst):
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            shutil.copy(f"{src}/{f}", f"{dst}/{os.path.basename(src)}-{f}")


def test_stream_resumes_without_loss_or_repeats(spark, sf001, scratch):
    _split_ad_log(spark, sf001, scratch)
    tables = f"{scratch}/tables"
    for name in ("app_dir_lines", "stop_words"):
        shutil.copy(f"{sf001}/{name}.parquet", f"{tables}/{name}.parquet")
    _move_files(f"{scratch}/part1", f"{tables}/ad_log.parquet")
    root, proot = f"{scratch}/funnel", f"{scratch}/profiles"
    S.start_funnel_by_region(spark, tables, root).awaitTermination()
    S.start_user_profiles(spark, tables, proot).awaitTermination()
    partial = running.read_running_aggregate(spark, f"{root}/result")
    _move_files(f"{scratch}/part2", f"{tables}/ad_log.parquet")
    S.start_funnel_by_region(spark, tables, root).awaitTermination()
    S.start_user_profiles(spark, tables, proot).awaitTermination()
    final = running.read_running_aggregate(spark, f"{root}/result")
    want = PR.funnel_by_region_report(spark, sf001)
    assert rows_of(final.select(*want.columns)) == rows_of(want)
    assert partial.groupBy().sum("ysrequest").first()[0] < final.groupBy().sum("ysrequest").first()[0]
    from adlens.plans.tags import user_profiles_text

    profiles = running.read_partial_aggregates(spark, f"{proot}/partials", ["user_id", "tag"], ["weight"])
    want_profiles = rows_of(user_profiles_text(spark, sf001).select("user_id", "tag", "weight"))
    assert rows_of(profiles) == want_profiles
    folded = running.compact_partial_aggregates(spark, f"{proot}/partials", ["user_id", "tag"], ["weight"])
    assert folded >= 1
    assert rows_of(running.read_partial_aggregates(spark, f"{proot}/partials", ["user_id", "tag"], ["weight"])) == want_profiles
    assert set(MEASURES) <= set(final.columns)


def test_stream_jobs_equal_batch_jobs(spark, sf001):
    from adlens.plans.logins import login_terminal_counts

    assert rows_of(S.region_counts_stream(spark, sf001)) == rows_of(PR.region_count_report(spark, sf001))
    assert rows_of(S.login_terminal_counts_stream(spark, sf001)) == rows_of(login_terminal_counts(spark, sf001))
