"""Ingest: raw comma-separated ad-log lines to the typed 85-column table.

Fields are split on every comma with no quoting (a quoted ``"big, sale"``
is two fields, quotes kept). The split limit is the line's length, so
trailing empty fields are kept and a line of only commas falls one field
short. Lines with fewer than 85 fields are dropped; extra fields are
ignored. Unparseable ints become 0 and doubles 0.0, so ingest never yields
NULL. The whole job is one narrow projection: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.numbers import lenient_double, lenient_int, plain_double, strict_int
from adlens.sources.schema import AD_LOG_COLUMNS, AD_LOG_FIELD_COUNT

_PARSERS = {"string": lambda c: c, "int": lenient_int, "double": lenient_double}
_PLAIN_PARSERS = _PARSERS | {"double": lambda c: F.when(plain_double(c), lenient_double(c)).otherwise(0.0)}


def split_valid_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """``f``: the field array of each line with at least 85 fields. A carriage
    return that ends the line is not part of it."""
    line = F.regexp_replace(F.col(column), r"\r\z", "")
    fields = F.split(line, ",", F.length(line))
    return lines.select(fields.alias("f")).where(F.size("f") >= AD_LOG_FIELD_COUNT)


def typed_projection(fields: DataFrame, plain: bool = False) -> DataFrame:
    """Name and type the first 85 fields of ``f``. With ``plain``, doubles in
    other spellings than the audit counts as readable become 0.0 too."""
    parsers = _PLAIN_PARSERS if plain else _PARSERS
    return fields.select(
        *[parsers[kind](F.col("f")[i]).alias(name) for i, (name, kind) in enumerate(AD_LOG_COLUMNS)]
    )


def parse_ad_log_lines(lines: DataFrame, column: str = "line", plain: bool = False) -> DataFrame:
    """Raw lines (one per row in ``column``) to the typed ad-log table."""
    return typed_projection(split_valid_lines(lines, column), plain)


def ingest_audit(lines: DataFrame, column: str = "line") -> DataFrame:
    """``column_name, empty, unreadable`` per ad-log column: how many fields of
    the kept lines are empty, and how many others are no plainly written
    number of the column's type (ingest turns nearly all of these into 0). One pass over the lines."""
    readable = {"int": lambda c: strict_int(c).isNotNull(), "double": plain_double}
    counts = []
    for i, (name, kind) in enumerate(AD_LOG_COLUMNS):
        field = F.col("f")[i]
        unreadable = F.count_if((field != "") & ~readable[kind](field)) if kind in readable else F.lit(0).cast("long")
        counts.append(F.struct(F.lit(name).alias("column_name"), F.count_if(field == "").alias("empty"), unreadable.alias("unreadable")))
    return split_valid_lines(lines, column).agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def dropped_lines(lines: DataFrame, column: str = "line") -> int:
    """How many lines ingest drops for having too few fields."""
    return lines.count() - split_valid_lines(lines, column).count()


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw log text (plain or bzip2; bzip2 is splittable) as ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def ingest_to_parquet(spark: SparkSession, input_path: str, output_path: str, mode: str = "errorifexists") -> None:
    """Read raw log text, type it and write Parquet; fails if the output
    exists unless ``mode`` says otherwise."""
    parse_ad_log_lines(read_raw_log(spark, input_path)).write.mode(mode).parquet(output_path)
