"""Stored summaries of who holds which tag on which day, from which the overlap of audiences is estimated.

A summary is a theta sketch of at most 128 KB, whatever the number of users. Sketches of several days or tags can be
united, intersected and subtracted, so questions about any tags and days never read the profiles again.

Layout: ``root/v=N/day=YYYYMMDD/profiles=M``, where ``M`` is the version of the profile store that the day's summaries
were made from. A day whose profiles have a newer version since is renewed, and no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.sources.sinks import VERSION, day_folders, folders, next_version, read_profile_store

# Binary logarithm of the users a sketch keeps: the standard error is below 0.8 % of the users of both tags.
SKETCH_SIZE = 14


def days_to_renew(spark: SparkSession, profiles_root: str, root: str) -> dict[str, int]:
    """The days whose summaries are missing or older than their profiles, with the version of the profiles."""
    profiles = {day: int(path.rsplit(f"/{VERSION}=", 1)[1].split("/")[0]) for day, path in day_folders(spark, profiles_root.rstrip("/")).items()}
    made_from = {day: {int(version) for version in folders(spark, path, "profiles=")} for day, path in day_folders(spark, root.rstrip("/")).items()}
    return {day: version for day, version in profiles.items() if version not in made_from.get(day, ())}


def renew_tag_summaries(spark: SparkSession, profiles_root: str, root: str) -> list[str]:
    """Bring the summaries at ``root`` up to date with the profile store; returns the days that were renewed."""
    days = days_to_renew(spark, profiles_root, root)
    if days:
        tags = read_profile_store(spark, profiles_root, list(days)).select("user_id", "day", F.inline("tags")).where("tag is not null and weight > 0")
        # Hashed first, as sketches take no empty text.
        sketches = tags.groupBy("day", "tag").agg(F.theta_sketch_agg(F.xxhash64("user_id"), SKETCH_SIZE).alias("users"))
        version = F.create_map(*[F.lit(x) for item in days.items() for x in item])[F.col("day")]
        path = f"{root.rstrip('/')}/{VERSION}={next_version(spark, root)}"
        sketches.withColumn("profiles", version).write.mode("errorifexists").partitionBy("day", "profiles").parquet(path)
    return sorted(days)


def tag_audiences(spark: SparkSession, root: str, first_day: str, last_day: str) -> DataFrame:
    """``tag, users``: one sketch per tag of all who held it on a day from ``first_day`` to ``last_day``."""
    root = root.rstrip("/")
    paths = [path for day, path in day_folders(spark, root).items() if first_day <= day <= last_day]
    stored = spark.read.schema("tag string, users binary").option("basePath", root).parquet(*paths) if paths else spark.createDataFrame([], "tag string, users binary")
    return stored.groupBy("tag").agg(F.theta_union_agg("users", SKETCH_SIZE).alias("users"))


def tag_overlap(audiences: DataFrame, tag: str) -> DataFrame:
    """``tag, both_users, tag_only_users, t_only_users`` for each other tag: the estimated numbers of users who hold
    both it and ``tag``, only it, and only ``tag``."""
    held = audiences.where(F.col("tag") == tag).agg(F.theta_union_agg("users", SKETCH_SIZE)).first()[0]  # one sketch
    chosen, users = F.lit(bytes(held)), F.col("users")
    number: dict[str, Column] = {
        "both_users": F.theta_intersection(users, chosen),
        "tag_only_users": F.theta_difference(users, chosen),
        "t_only_users": F.theta_difference(chosen, users),
    }
    return audiences.where(F.col("tag") != tag).select("tag", *[F.theta_sketch_estimate(sketch).alias(name) for name, sketch in number.items()])
