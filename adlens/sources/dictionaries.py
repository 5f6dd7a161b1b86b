"""The app dictionary and stop-word inputs.

App dictionary file: tab-separated lines, no header. Zero-based field 1 is
the app name and field 4 the app id, both verbatim. Reports need at least 6
fields per line, tagging and publishing 5. For a repeated id the line that
comes last in the file wins, so lines carry their position ``line_no``.

Stop-word file: one word per line, taken verbatim (no trimming or case
folding; '' is a word).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.text import split_keep_trailing

REPORT_MIN_FIELDS = 6
TAGGING_MIN_FIELDS = 5


def read_app_dir_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw dictionary text files as ``(line_no, line)``.

    ``line_no`` orders lines as they appear: by file path, then by the start
    of the file split, then by position within the split (Spark packs splits
    into partitions largest first, so a plain row id would not follow file
    order across files). It is a struct, compared field by field.
    """
    position = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path).select(position.alias("line_no"), F.col("value").alias("line"))


def app_dictionary(app_dir_lines: DataFrame, min_fields: int = REPORT_MIN_FIELDS) -> DataFrame:
    """Unique ``(appid, appname)``; the largest ``line_no`` wins per appid."""
    fields = split_keep_trailing("line", "\t")
    parsed = (
        app_dir_lines.select("line_no", fields.alias("f"))
        .where(F.size("f") >= min_fields)
        .select("line_no", F.col("f")[4].alias("appid"), F.col("f")[1].alias("appname"))
    )
    return parsed.groupBy("appid").agg(F.max_by("appname", "line_no").alias("appname"))


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words, compared exactly."""
    return stop_words.select("word").where(F.col("word").isNotNull()).distinct()


def read_stop_words_text(spark: SparkSession, path: str) -> DataFrame:
    """A stop-word text file as ``(word)``, one verbatim word per line."""
    return spark.read.text(path).select(F.col("value").alias("word"))
