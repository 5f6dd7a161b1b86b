"""Readers for the Parquet tables the jobs consume.

A tables folder holds one Parquet table per name (``ad_log.parquet``,
``app_dir_lines.parquet``, ...). Readers return lazy DataFrames; Catalyst
prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.sources.schema import AD_LOG_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_ad_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ad log with its declared 85-column schema."""
    return spark.read.schema(AD_LOG_SCHEMA).parquet(table_path(tables_dir, "ad_log"))
