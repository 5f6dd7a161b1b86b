"""Catalog of the named jobs, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adlens.plans import apps, geo, identity, ingest, logins, model, people, reports, sketches, sql, tags
from adlens.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [reports, apps, tags, sketches, model, identity, people, geo, logins, ingest, sql]
_STREAMS = ["region_counts_stream", "funnel_by_region_stream", "login_terminal_counts_stream", "user_profiles_stream"]


def jobs() -> dict[str, Job]:
    """Every public ``(spark, tables_dir) -> DataFrame`` job by name."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith(("_", "run_", "read_")) or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(getattr(fn, "__code__", None).co_varnames[:2]) if hasattr(fn, "__code__") else []
            if params == ["spark", "tables_dir"]:
                found[name] = fn
    for name in _STREAMS:
        found[name] = getattr(streams, name)
    return dict(sorted(found.items()))


#: Jobs whose result is delivered as text lines, and what writes them.
TEXT_WRITERS: dict[str, Callable[[SparkSession, str, str], None]] = {
    "region_count_tsv": reports.run_region_count_tsv,
    "funnel_by_region_exclusive_text": reports.run_funnel_by_region_exclusive_text,
    "funnel_by_app_resolved_text": apps.run_funnel_by_app_resolved_text,
    "funnel_by_app_lookup_text": apps.run_funnel_by_app_lookup_text,
    "user_profiles_text": tags.run_user_profiles_text,
}
