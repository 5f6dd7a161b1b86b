from __future__ import annotations

import pytest

from adlens.plans import apps as A
from adlens.plans import reports as P
from adlens.plans import tags as T

PLAIN_REPORTS = [
    P.region_count_report,
    P.region_count_default_city,
    P.funnel_by_region_report,
    P.funnel_by_region_exclusive_text,
    P.funnel_by_carrier_report,
    P.funnel_by_network_report,
    P.funnel_by_device_report,
    P.funnel_by_os_report,
    P.funnel_by_channel_report,
    P.funnel_by_app_report,
    P.funnel_all_dimensions,
    P.funnel_by_day,
]


def _plans(df) -> tuple[str, str]:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString(), qe.sparkPlan().toString()


@pytest.mark.parametrize("job", PLAIN_REPORTS, ids=[j.__name__ for j in PLAIN_REPORTS])
def test_plain_reports_scan_once_shuffle_once(spark, sf001, job):
    executed, physical = _plans(job(spark, sf001))
    assert executed.count("Exchange") == 1
    assert physical.count("FileScan parquet") == 1
    assert "PythonUDF" not in executed and "ArrowEvalPython" not in executed and "BatchEvalPython" not in executed
    read_schema = physical.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema.count(":") <= 14, read_schema


@pytest.mark.parametrize("job", [T.event_tags, T.keyword_tags], ids=["event_tags", "keyword_tags"])
def test_tag_jobs_broadcast_their_lookups(spark, sf001, job):
    executed, physical = _plans(job(spark, sf001))
    assert "SortMergeJoin" not in physical
    assert "BroadcastHashJoin" in physical
    assert "PythonUDF" not in executed
    # The events are never hash-partitioned; only lookups and dictionary
    # parsing shuffle.
    assert "hashpartitioning(sessionid" not in executed


@pytest.mark.parametrize("job", [A.funnel_by_app_resolved_text, A.funnel_by_app_union, A.unresolved_app_ids])
def test_app_names_are_looked_up_after_aggregation(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    below = next(line for line in lines[join + 1 :] if "Aggregate" in line or "Relation" in line)
    assert "Aggregate" in below
