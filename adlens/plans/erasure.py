"""Erase people who ask for it from the stored log and the profile store.

Whom to erase is settled and stored before anything is erased: the erased rows are what links a person's IDs, so a
run that was cut short could not find them all again. Run again with the same record, the job carries on with that list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids
from adlens.operators.identity import erasure_receipt, id_sets, id_sets_of_people, ids_to_erase
from adlens.operators.joins import small_side
from adlens.sources import log_store, sinks

# How Spark names the folder of rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _days(rows: DataFrame) -> list[str]:
    return [row["day"] for row in rows.select(F.coalesce("day", F.lit(NO_DAY)).alias("day")).distinct().collect()]


def run_erasure(spark: SparkSession, requests: DataFrame, log_root: str, profiles_root: str, record_root: str) -> DataFrame:
    """Erase everyone whom ``requests`` (``user_id``) name; returns the receipt, one row per person.

    Both stores get new versions of the days that held erased rows. The old versions still hold them until the
    folders that ``sources.sinks.superseded_folders`` lists are removed, which is left to the owner of the stores.
    """
    log, store = log_store.read_log(spark, log_root), sinks.read_profile_store(spark, profiles_root)
    if sinks.latest_version(spark, f"{record_root}/receipt") is None:
        sets = id_sets(log)
        if sinks.latest_version(spark, f"{record_root}/ids") is None:
            sinks.write_new_version(ids_to_erase(sets, store, requests), f"{record_root}/ids")
        sinks.write_new_version(id_sets_of_people(sets, sinks.read_latest(spark, f"{record_root}/ids")), f"{record_root}/id_sets")
        theirs = sinks.read_latest(spark, f"{record_root}/id_sets")
        sinks.write_new_version(erasure_receipt(theirs, store, sinks.read_latest(spark, f"{record_root}/ids")), f"{record_root}/receipt")
    erased_sets = small_side(sinks.read_latest(spark, f"{record_root}/id_sets").select("user_ids"))
    user_ids = small_side(sinks.read_latest(spark, f"{record_root}/ids").select(F.col("id").alias("user_id")))
    for folder in log_store.delivery_folders(spark, log_root):
        read = lambda days=None: log_store.read_delivery(spark, folder, days).withColumn("user_ids", all_user_ids())
        if days := _days(read().join(erased_sets, "user_ids", "left_semi")):
            sinks.replace_days(read(days).join(erased_sets, "user_ids", "left_anti").drop("user_ids"), folder, days)
    if days := _days(store.join(user_ids, "user_id", "left_semi")):
        sinks.replace_days(sinks.read_profile_store(spark, profiles_root, days).join(user_ids, "user_id", "left_anti"), profiles_root, days)
    return sinks.read_latest(spark, f"{record_root}/receipt")
