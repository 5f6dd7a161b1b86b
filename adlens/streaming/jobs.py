"""Streaming jobs: reports and profiles kept current as the logs arrive.

Each job reads its table folder as a file stream, keeps its progress and
state under the cluster's checkpoint folder and writes its result table
there. The ``(spark, tables_dir)`` functions run the stream until all
available input is processed (``availableNow``) and return the current
result; ``start_*`` functions start the same streams for continuous use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.funnel import funnel_aggregates
from adlens.operators import logins as L
from adlens.operators import tagging as G
from adlens.plans.apps import tagging_dictionary
from adlens.session import work_folder
from adlens.sources.schema import AD_LOG_SCHEMA
from adlens.sources.tables import read_ad_log, read_table, table_path
from adlens.streaming import running

LOGIN_LINES_SCHEMA = "line string"


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over table ``name`` of ``tables_dir``.

    A table stored as a folder of Parquet files is streamed as that folder:
    every new file is new input. A table stored as a single Parquet file is
    streamed from its parent folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def ad_log_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, tables_dir, "ad_log", AD_LOG_SCHEMA, max_files_per_trigger)


def login_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables_dir, "login_lines", LOGIN_LINES_SCHEMA)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_region_counts(spark: SparkSession, tables_dir: str, root: str, available_now: bool = True):
    stream = ad_log_stream(spark, tables_dir)
    return running.running_aggregate(
        stream, ["provincename", "cityname"], [F.count(F.lit(1)).alias("ct")], f"{root}/result", f"{root}/checkpoint",
        available_now,
    )


def start_funnel_by_region(spark: SparkSession, tables_dir: str, root: str, available_now: bool = True):
    stream = ad_log_stream(spark, tables_dir)
    return running.running_aggregate(
        stream, ["provincename", "cityname"], funnel_aggregates("standard"), f"{root}/result", f"{root}/checkpoint",
        available_now,
    )


def start_login_terminal_counts(spark: SparkSession, tables_dir: str, root: str, available_now: bool = True):
    stream = L.parse_login_lines(login_stream(spark, tables_dir))
    return running.running_aggregate(
        stream, ["terminal"], [F.count(F.lit(1)).alias("times")], f"{root}/result", f"{root}/checkpoint", available_now
    )


def start_user_profiles(spark: SparkSession, tables_dir: str, root: str, available_now: bool = True):
    dictionary = tagging_dictionary(spark, tables_dir)
    stops = read_table(spark, tables_dir, "stop_words")
    stream = ad_log_stream(spark, tables_dir)
    return running.partial_aggregates(
        stream, lambda batch: G.user_profiles(batch, dictionary, stops), f"{root}/partials", f"{root}/checkpoint",
        available_now,
    )


def _result(spark: SparkSession, root: str, rows: DataFrame, keys: list[str], aggregates: list) -> DataFrame:
    """The stream's current result; of an input without rows, which starts no
    batch, the empty one. ``rows`` is the input as a table."""
    found = running.read_running_aggregate(spark, f"{root}/result")
    return rows.limit(0).groupBy(*keys).agg(*aggregates) if found is None else found


def region_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per province and city, kept current as the ad log arrives."""
    root = work_folder(spark, "region-counts-stream")
    _run(start_region_counts(spark, tables_dir, root))
    found = _result(spark, root, read_ad_log(spark, tables_dir), ["provincename", "cityname"], [F.count(F.lit(1)).alias("ct")])
    return found.select("ct", "provincename", "cityname")


def funnel_by_region_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The province and city funnel, kept current as the ad log arrives."""
    root = work_folder(spark, "funnel-by-region-stream")
    _run(start_funnel_by_region(spark, tables_dir, root))
    return _result(spark, root, read_ad_log(spark, tables_dir), ["provincename", "cityname"], funnel_aggregates("standard"))


def login_terminal_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login rows per terminal, kept current as the login log arrives."""
    root = work_folder(spark, "login-terminal-counts-stream")
    _run(start_login_terminal_counts(spark, tables_dir, root))
    logins = L.parse_login_lines(read_table(spark, tables_dir, "login_lines"))
    return _result(spark, root, logins, ["terminal"], [F.count(F.lit(1)).alias("times")]).select("terminal", "times")


def user_profiles_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User tag profiles, kept current as the ad log arrives."""
    root = work_folder(spark, "user-profiles-stream")
    _run(start_user_profiles(spark, tables_dir, root))
    return running.read_partial_aggregates(spark, f"{root}/partials", ["user_id", "tag"], ["weight"])
