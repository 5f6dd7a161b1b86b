"""Hours in which ads were won at unusual prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.reports import request_seconds
from adlens.session import work_folder, write_and_reload


def medians(counted: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """``*keys, name, n``: the exact median of ``value``, each row of which stands for ``n`` equal ones.

    Values are passed in order, so a large group is sorted on disk and never held in memory.
    """
    group = Window.partitionBy(*keys)
    upto = F.sum("n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    placed = counted.withColumn("upto", upto).withColumn("total", F.sum("n").over(group))
    at = lambda place: F.max(F.when((F.col("upto") - F.col("n") < place) & (F.col("upto") >= place), F.col(value)))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    return placed.groupBy(*keys).agg(((at(low) + at(high)) / 2).alias(name), F.sum("n").alias("n"))


def unusual_win_prices(events: DataFrame, hours: int = 24, times: float = 5.0, least: int = 20) -> DataFrame:
    """``provincename, hour, wins, usual, spread, unusual`` per province and hour with a won ad.

    ``usual`` is the median price of the province's wins in the ``hours`` before, ``spread`` the median distance
    from it, and ``unusual`` the number of wins more than ``times`` the spread away. With fewer than ``least``
    earlier wins these are NULL. Wins are counted by price before anything else.
    """
    won = events.where((F.col("iswin") == 1) & (F.abs("winprice") < float("inf"))).withColumn("at", F.floor(request_seconds() / 3600))
    place = F.coalesce(F.concat(F.lit("="), "provincename"), F.lit("")).alias("place")  # NULL is a place too
    priced = won.where("at is not null").groupBy(place, "provincename", "at", F.left("requestdate", F.lit(13)).alias("hour"), "winprice").agg(F.count("*").alias("n"))
    priced = write_and_reload(priced, f"{work_folder(events.sparkSession, 'win-prices')}/priced")
    keys = ["place", "at"]
    wins = priced.groupBy(*keys, "provincename", "hour").agg(F.sum("n").alias("wins"))
    later = priced.select("place", F.explode(F.sequence(F.col("at") + 1, F.col("at") + hours)).alias("at"), "winprice", "n")
    earlier = later.join(wins.select(*keys), keys).groupBy(*keys, "winprice").agg(F.sum("n").alias("n"))
    usual = medians(earlier, keys, "winprice", "usual").where(F.col("n") >= least).drop("n")
    away = F.abs(F.col("winprice") - F.col("usual"))
    distances = earlier.join(usual, keys).groupBy(*keys, "usual", away.alias("away")).agg(F.sum("n").alias("n"))
    spread = medians(distances, [*keys, "usual"], "away", "spread").drop("n")
    far = priced.join(spread, keys).groupBy(*keys, "usual", "spread").agg(F.sum(F.when(away > times * F.col("spread"), F.col("n")).otherwise(0)).alias("unusual"))
    return wins.join(far, keys, "left").select("provincename", "hour", "wins", "usual", "spread", "unusual")
