"""The stored ad log, which grows by deliveries, and reports that are stored by day.

Layout of the log: ``root/delivery=NAME/v=N/day=YYYY-MM-DD``. Each delivery is written whole or not at all, and once
only. A report keeps its days as the profile store does, so that some can be replaced without touching the others.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adlens.sources.schema import AD_LOG_COLUMNS, AD_LOG_SCHEMA
from adlens.sources.sinks import VERSION, day_folders, folders, latest_version, next_version


def add_delivery(rows: DataFrame, root: str, name: str) -> list[str]:
    """Append typed ad-log rows with their ``day`` to the log as delivery ``name``; returns the days it holds.

    A delivery that the log has already is not written again. One that was cut short is, and what is left of the
    first try is never read.
    """
    if not re.fullmatch(r"[\w.-]+", name):
        raise ValueError(f"not a delivery name: {name!r}")
    spark, path = rows.sparkSession, f"{root.rstrip('/')}/delivery={name}"
    if latest_version(spark, path) is None:
        columns = [column for column, _ in AD_LOG_COLUMNS]
        rows.select(*columns, "day").write.mode("errorifexists").partitionBy("day").parquet(f"{path}/{VERSION}={next_version(spark, path)}")
    return list(day_folders(spark, path))


def read_log(spark: SparkSession, root: str, days: Collection[str] | None = None) -> DataFrame:
    """The stored log, or some days of it; only the folders of those days are read."""
    found = [item for folder in delivery_folders(spark, root) for item in day_folders(spark, folder).items()]
    paths = [path for day, path in found if days is None or day in days]
    return spark.read.schema(AD_LOG_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], AD_LOG_SCHEMA)


def delivery_folders(spark: SparkSession, root: str) -> list[str]:
    """The folder of each delivery in the log."""
    return [f"{root.rstrip('/')}/delivery={name}" for name in folders(spark, root, "delivery=")]


def read_delivery(spark: SparkSession, folder: str, days: Collection[str] | None = None) -> DataFrame:
    """One delivery, or some days of it, with its ``day`` as text (NULL for rows without one)."""
    paths = [path for day, path in day_folders(spark, folder).items() if days is None or day in days]
    schema = T.StructType([*AD_LOG_SCHEMA, T.StructField("day", T.StringType())])
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths)


def replace_report_days(report: DataFrame, root: str) -> None:
    """Write the days of ``report`` (with a ``day``) in place of those stored; other days are not touched."""
    path = f"{root.rstrip('/')}/{VERSION}={next_version(report.sparkSession, root)}"
    report.write.mode("errorifexists").partitionBy("day").parquet(path)


def read_report_days(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The whole stored report, each day as it was last written."""
    root = root.rstrip("/")
    paths = list(day_folders(spark, root).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*schema.names)
