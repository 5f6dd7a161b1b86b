"""What people do over time: sessions of use, returns on later days, and clicks after impressions.

A person is a set of device IDs linked by log rows, placeholder IDs left out, named by the smallest ID. Log rows
meet the people in one join, which adaptive execution splits for a busy device, and are summed up per second or day
before they are ordered in time, so neither a busy device nor a busy person fills a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.components import connected_components
from adlens.operators.identity import ids_without_placeholders, row_ids, star_edges
from adlens.operators.reports import request_day, request_seconds

DAY = 86_400


def people_by_ids(events: DataFrame) -> DataFrame:
    """``user_ids, person``: the person behind each distinct ID set of a row; sets of placeholders have none."""
    sets = ids_without_placeholders(events)
    people = connected_components(star_edges(sets)).withColumnRenamed("component", "person")
    return sets.select("user_ids", F.col("ids")[0].alias("id")).join(people, "id").select("user_ids", "person")


def returning_people(events: DataFrame) -> DataFrame:
    """``first_day, day, people``: how many of those first seen on one day have a row on another."""
    seen = row_ids(events.withColumn("day", request_day()), keep=("day",)).where("day is not null").distinct()
    days = seen.join(people_by_ids(events), "user_ids").select("person", "day").distinct()
    first = F.min("day").over(Window.partitionBy("person"))
    return days.select(first.alias("first_day"), "day").groupBy("first_day", "day").agg(F.count("*").alias("people"))


def usage_sessions(events: DataFrame, gap: int = 1800) -> DataFrame:
    """``user_id, started_at, ended_at, events, apps, clicks`` per session: rows of a person of which each comes
    less than ``gap`` seconds after the one before."""
    clicked = F.coalesce((F.col("requestmode") == 3) & (F.col("iseffective") == 1), F.lit(False)).cast("long")
    timed = events.withColumn("at", request_seconds()).withColumn("click", clicked).where("at is not null")
    keys = ["at", "requestdate", "appid"]
    rows = row_ids(timed, keep=(*keys, "click")).join(people_by_ids(events), "user_ids")
    counts = rows.groupBy("person", *keys).agg(F.count("*").alias("events"), F.sum("click").alias("clicks"))
    in_time = Window.partitionBy("person").orderBy("at")
    pause = F.coalesce(F.col("at") - F.lag("at").over(in_time) >= gap, F.lit(True)).cast("long")
    paused = counts.withColumn("pause", pause)
    numbered = paused.withColumn("session", F.sum("pause").over(in_time.rangeBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(F.col("person").alias("user_id"), "session").agg(
        F.min("requestdate").alias("started_at"),
        F.max("requestdate").alias("ended_at"),
        F.sum("events").alias("events"),
        F.count_distinct(F.when(F.col("appid") != "", F.col("appid"))).alias("apps"),
        F.sum("clicks").alias("clicks"),
    ).drop("session")


def click_attribution(events: DataFrame, within: int = DAY) -> DataFrame:
    """``sessionid, adorderid, shown_sessionid, seconds`` per effective click on an ad order: the last impression
    of the order that the person had up to ``within`` seconds before (NULL if there is none).

    Time is cut into spans of that length. Impressions go to their own span and the next one, so each click finds
    all it needs in its span, and a popular order of a busy person is still many small groups.
    """
    ads = events.where(F.col("requestmode").isin(2, 3) & (F.col("iseffective") == 1) & (F.col("adorderid") != 0))
    # Clicks are numbered on the scan, before any join, so a retried task gives them the same numbers.
    click = F.when(F.col("requestmode") == 3, F.monotonically_increasing_id())
    rows = row_ids(ads.withColumn("at", request_seconds()).withColumn("click", click), keep=("sessionid", "adorderid", "at", "click"), all_rows=True)
    rows = rows.where("click is not null or (at is not null and size(user_ids) > 0)")
    rows = rows.join(people_by_ids(events), "user_ids", "left").where("click is not null or person is not null")
    # A click without a person or a time meets nobody; its session keeps it apart from other such clicks.
    rows = rows.withColumn("person", F.when(F.col("at").isNotNull() & F.col("person").isNotNull(), F.col("person")).otherwise(F.col("sessionid")))
    # Each click stays a row; of a second's impressions the smallest session is left.
    rows = rows.groupBy("person", "adorderid", "at", "click").agg(F.min("sessionid").alias("sessionid"))
    span, shown = F.floor(F.col("at") / within), F.col("click").isNull()
    rows = rows.withColumn("span", F.explode(F.when(shown, F.array(span, span + 1)).otherwise(F.array(span))))
    so_far = Window.partitionBy("person", "adorderid", "span").orderBy("at", F.asc_nulls_first("click")).rowsBetween(Window.unboundedPreceding, 0)
    last = F.last(F.when(shown, F.struct("at", "sessionid")), ignorenulls=True).over(so_far)
    clicks = rows.withColumn("last", last).where("click is not null")
    seconds = F.col("at") - F.col("last.at")
    near = clicks.withColumn("seconds", F.when(seconds <= within, seconds))
    return near.select("sessionid", "adorderid", F.when(F.col("seconds").isNotNull(), F.col("last.sessionid")).alias("shown_sessionid"), "seconds")
