"""Sinks: report tables, text and JSON outputs, versioned lookups and the
daily profile store.

Reports append on rerun by default (a rerun adds a second copy of its rows,
as report tables have always behaved); the mode is exposed. Lookups and the
profile store are never overwritten in place: every write adds a new
version folder and readers pick the latest, so a job can read the current
version while writing the next one, and a failed write leaves the current
version intact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.funnel import MEASURES

VERSION = "v"


def write_report_table(report: DataFrame, root: str, table: str, mode: str = "append") -> str:
    """Write a report as the Parquet table ``root/table``; returns its path."""
    path = f"{root.rstrip('/')}/{table}"
    report.write.mode(mode).parquet(path)
    return path


def write_report_jdbc(report: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None) -> None:
    """Write a report to a database table over JDBC (append by default)."""
    report.write.mode(mode).jdbc(url, table, properties=properties or {})


def write_json_lines(report: DataFrame, path: str, mode: str = "append") -> None:
    """Append a (sorted) report as JSON lines; a sorted DataFrame writes
    range-partitioned files whose name order is the row order. NULL values
    are written as JSON nulls, so every line carries every column."""
    report.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_text_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column ``value`` DataFrame as text lines."""
    lines.write.mode(mode).text(path)


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def report_text_lines(report: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """Keys then measures, comma-joined, no header or quoting; a NULL key
    prints as ``null`` and doubles as ``3.0``."""
    return report.select(F.concat_ws(",", *[_text(F.col(k)) for k in keys], *[_text(F.col(m)) for m in measures]).alias("value"))


def tsv_lines(report: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Tab-joined columns, NULL as ``null``, keeping the report's order."""
    return report.select(F.concat_ws("\t", *[_text(F.col(c)) for c in columns]).alias("value"))


# ---- versioned tables -------------------------------------------------------


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether Spark finished writing ``folder``."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def folders(spark: SparkSession, root: str, prefix: str) -> dict[str, bool]:
    """What follows ``prefix`` in the names of the folders under ``root``, and
    whether each folder's write was committed (it then holds ``_SUCCESS``)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(root)):
        return {}
    found = [f.getPath() for f in fs.listStatus(path(root)) if f.isDirectory() and f.getPath().getName().startswith(prefix)]
    return {f.getName()[len(prefix) :]: fs.exists(path(f, "_SUCCESS")) for f in found}


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version number under ``root``, or None."""
    return max((int(v) for v, done in folders(spark, root, f"{VERSION}=").items() if done), default=None)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed version of a versioned table, or None when absent."""
    version = latest_version(spark, root)
    return None if version is None else spark.read.parquet(f"{root.rstrip('/')}/{VERSION}={version}")


def write_new_version(table: DataFrame, root: str) -> int:
    """Write ``table`` as the next version under ``root``; returns it. The
    number of a write that was cut short is not used again."""
    version = next_version(table.sparkSession, root)
    table.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{VERSION}={version}")
    return version


def publish_lookup(spark: SparkSession, root: str, updates: DataFrame, key: str | Sequence[str]) -> int:
    """Upsert ``updates`` into the versioned lookup at ``root``: new values
    replace old ones, other keys stay. Writes a new version."""
    from adlens.operators.joins import upsert_lookup

    existing = read_latest(spark, root)
    merged = updates if existing is None else upsert_lookup(existing, updates, key)
    return write_new_version(merged, root)


# ---- daily profile store ----------------------------------------------------

PROFILE_STORE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField(
            "tags",
            T.ArrayType(T.StructType([T.StructField("tag", T.StringType()), T.StructField("weight", T.LongType())])),
        ),
        T.StructField("day", T.StringType()),
        T.StructField(VERSION, T.IntegerType()),
    ]
)


def day_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Each day's latest committed folder. A version is committed as a whole,
    or, when it replaces a single day, with that day's folder."""
    found = {}
    for version, whole in sorted(folders(spark, root, f"{VERSION}=").items(), key=lambda item: int(item[0])):
        for day, alone in folders(spark, f"{root}/{VERSION}={version}", "day=").items():
            if whole or alone:
                found[day] = f"{root}/{VERSION}={version}/day={day}"
    return found


def read_profile_store(spark: SparkSession, root: str, days: Sequence[str] | None = None) -> DataFrame:
    """Current store (or some days of it): for each day, the rows of its latest
    committed version.

    Layout: ``root/v=N/day=YYYYMMDD``; a version holds complete copies of the
    days that its write touched. Only the chosen folders are read.
    """
    root = root.rstrip("/")
    paths = [path for day, path in day_folders(spark, root).items() if days is None or day in days]
    if not paths:
        return spark.createDataFrame([], "user_id string, day string, tags array<struct<tag:string,weight:bigint>>")
    return spark.read.schema(PROFILE_STORE_SCHEMA).option("basePath", root).parquet(*paths).select("user_id", "day", "tags")


def replace_days(rows: DataFrame, root: str, days: Sequence[str]) -> None:
    """Write ``rows`` as the new content of ``days`` in a store kept by day, also of those that have no rows left.
    Other days are not touched."""
    spark, path = rows.sparkSession, f"{root.rstrip('/')}/{VERSION}={next_version(rows.sparkSession, root)}"
    rows.write.mode("errorifexists").partitionBy("day").parquet(path)
    for day in set(days) - set(folders(spark, path, "day=")):
        rows.drop("day").limit(0).write.mode("errorifexists").parquet(f"{path}/day={day}")


def superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of a store kept by day that newer versions of their days replace. They are no longer read."""
    root = root.rstrip("/")
    current = day_folders(spark, root)
    versions = [f"{root}/{VERSION}={version}" for version in folders(spark, root, f"{VERSION}=")]
    found = [(day, f"{path}/day={day}") for path in versions for day in folders(spark, path, "day=")]
    return [path for day, path in found if day in current and path != current[day]]


def profile_store_exists(spark: SparkSession, root: str) -> bool:
    return latest_version(spark, root) is not None


def next_version(spark: SparkSession, root: str) -> int:
    return max(map(int, folders(spark, root, f"{VERSION}=")), default=-1) + 1


def seed_profile_store(spark: SparkSession, root: str, profiles: DataFrame) -> None:
    """Create the store from existing ``user_id, day, tags`` rows. Fails if the store exists. What an earlier
    try left unfinished is neither read nor written to, so it can be run again."""
    if profile_store_exists(spark, root):
        raise FileExistsError(f"a profile store exists at {root}")
    version = next_version(spark, root)
    profiles.select("user_id", "tags", "day").write.mode("errorifexists").partitionBy("day").parquet(f"{root.rstrip('/')}/{VERSION}={version}")


def upsert_profiles(spark: SparkSession, root: str, profiles: DataFrame) -> int:
    """Upsert a batch of ``user_id, day, tags`` rows, unique by user and day:
    each replaces or adds one profile. Writes one new version with every day
    of the batch; other days are not touched."""
    new = profiles.select("user_id", "day", "tags")
    days = [r["day"] for r in new.select("day").distinct().collect()]
    kept = read_profile_store(spark, root, days).join(new.select("user_id", "day"), ["user_id", "day"], "left_anti")
    version = next_version(spark, root)
    new.unionByName(kept).write.mode("errorifexists").partitionBy("day").parquet(f"{root.rstrip('/')}/{VERSION}={version}")
    return version


def upsert_profile_day(spark: SparkSession, root: str, day: str, profiles: DataFrame, replace_day: bool = False) -> int:
    """Write day ``day`` of the store as a new version: the new profiles
    (``user_id, tags``), plus, unless ``replace_day``, each old row of that
    day whose user has no new profile. Other days are not touched."""
    from adlens.operators.profiles import upsert_day_profiles

    new = profiles.select("user_id", "tags")
    merged = new if replace_day else upsert_day_profiles(read_profile_store(spark, root, [day]), new)
    version = next_version(spark, root)
    merged.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{VERSION}={version}/day={day}")
    return version
