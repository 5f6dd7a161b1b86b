"""Row-count and ad-funnel reports over the typed ad log.

Every report is one grouped aggregation: a pruned scan, a partial
(map-side) aggregate, one shuffle on the grouping keys and a final
aggregate. Hot keys (one app holds a tenth of all rows) are absorbed by the
partial aggregate, so no key sends more than one row per task across the
shuffle. Keys are compared exactly and NULL is its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.funnel import FUNNEL_INPUTS, MEASURES, funnel_aggregates
from adlens.functions.text import is_blank

UNKNOWN_CITY = "未知"
OTHER = "其他"

# Labels of raw device-type codes; any other code or NULL is 其他 (other).
DEVICE_LABELS = {1: "手机", 2: "平板"}
# Labels of raw client (operating system) codes; anything else is 其他.
OS_LABELS = {1: "Android", 2: "iOS", 3: "wp"}

# Dimensions of the all-dimensions report: name and source column.
FUNNEL_DIMENSIONS = [
    ("province", "provincename"),
    ("city", "cityname"),
    ("carrier", "ispname"),
    ("network", "networkmannername"),
    ("device", "devicetype"),
    ("os", "client"),
    ("channel", "adplatformproviderid"),
    ("app", "appname"),
]


def region_counts(events: DataFrame) -> DataFrame:
    """Rows per (provincename, cityname): ``ct, provincename, cityname``."""
    return events.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("ct")).select(
        "ct", "provincename", "cityname"
    )


def region_counts_default_city(events: DataFrame) -> DataFrame:
    """As ``region_counts`` with a NULL or '' city reported as 未知."""
    city = F.when(F.coalesce(F.col("cityname"), F.lit("")) == "", F.lit(UNKNOWN_CITY)).otherwise(F.col("cityname"))
    return region_counts(events.select("provincename", city.alias("cityname")))


def sort_region_counts(counts: DataFrame) -> DataFrame:
    """Largest count first, ties by province then city, NULL first."""
    return counts.orderBy(F.desc("ct"), F.asc_nulls_first("provincename"), F.asc_nulls_first("cityname"))


def funnel_report(
    events: DataFrame,
    by: list[str | Column],
    rules: str = "standard",
    counts_as_double: bool = False,
) -> DataFrame:
    """Nine funnel measures per group of ``by``."""
    return events.groupBy(*by).agg(*funnel_aggregates(rules, counts_as_double))


def _label(code: str, labels: dict[int, str], name: str) -> Column:
    expr = None
    for value, text in labels.items():
        expr = F.when(F.col(code) == value, text) if expr is None else expr.when(F.col(code) == value, text)
    return expr.otherwise(OTHER).alias(name)


def funnel_by_device(events: DataFrame) -> DataFrame:
    """Standard funnel per raw devicetype code, labelled after grouping."""
    rep = funnel_report(events, ["devicetype"])
    return rep.select("devicetype", _label("devicetype", DEVICE_LABELS, "devicename"), *MEASURES)


def funnel_by_os(events: DataFrame) -> DataFrame:
    """Standard funnel per raw client code, labelled after grouping."""
    rep = funnel_report(events, ["client"])
    return rep.select("client", _label("client", OS_LABELS, "client_os"), *MEASURES)


def funnel_by_app(events: DataFrame) -> DataFrame:
    """Standard funnel per logged app name, leaving out NULL and 其他."""
    kept = events.where(F.col("appname").isNotNull() & (F.col("appname") != OTHER))
    return funnel_report(kept, ["appname"])


def _sum_by_app(measures: DataFrame) -> DataFrame:
    """Funnel measures of several app IDs summed per ``appname``."""
    return measures.groupBy("appname").agg(*[F.sum(m).alias(m) for m in MEASURES])


def funnel_by_app_resolved(events: DataFrame, dictionary: DataFrame, miss: str | None = "unknown") -> DataFrame:
    """Exclusive-rule funnel per app (counts as doubles), where a blank
    ``appname`` takes the dictionary's name for its ``appid``.

    A miss gives ``miss`` (``None`` keeps NULL). Non-blank names, 其他
    included, stay as logged. Events are summed per name or ID first, so the
    join sees one row per app however many events it has.
    """
    logged = F.when(~is_blank("appname"), F.col("appname")).alias("logged")
    unnamed = F.when(is_blank("appname"), F.col("appid")).alias("appid")
    per_id = funnel_report(events, [logged, unnamed], rules="exclusive", counts_as_double=True)
    named = per_id.join(dictionary.select("appid", "appname"), "appid", "left")
    return _sum_by_app(named.withColumn("appname", F.coalesce("logged", "appname", F.lit(miss).cast("string"))))


def funnel_by_app_union(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct union of the per-app report and a report of 其他-named rows
    renamed through the dictionary (rows without a match dropped)."""
    part_one = funnel_by_app(events)
    per_id = funnel_report(events.where(F.col("appname") == OTHER), ["appid"])
    part_two = _sum_by_app(per_id.join(dictionary.select("appid", "appname"), "appid"))
    return part_one.unionByName(part_two).distinct()


def unresolved_app_ids(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """App ids of blank-named rows the dictionary cannot resolve, with counts."""
    per_id = events.where(is_blank("appname")).groupBy("appid").agg(F.count(F.lit(1)).alias("events"))
    # An anti-join would be moved below the aggregation.
    known = dictionary.select("appid", F.lit(True).alias("known"))
    return per_id.join(known, "appid", "left").where(F.col("known").isNull()).select("appid", "events")


def funnel_all_dimensions(events: DataFrame) -> DataFrame:
    """Every per-dimension standard funnel from one scan, in long form.

    Each row is expanded once per dimension before the partial aggregate,
    so every dimension has the same totals.
    """
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(c).cast("string").alias("value")) for d, c in FUNNEL_DIMENSIONS]
    )
    long_form = events.select(F.inline(pairs), *FUNNEL_INPUTS)
    return funnel_report(long_form, ["dimension", "value"])


REQUEST_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def request_day() -> Column:
    """Date of ``requestdate`` when it is exactly a valid
    ``YYYY-MM-DD HH:MM:SS`` time, else NULL."""
    t = F.col("requestdate")
    parsed = F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(t.rlike(REQUEST_TIME), F.to_date(parsed))


def request_seconds() -> Column:
    """Seconds of ``requestdate`` since 1970 by its own clock (it has no time zone), NULL as in ``request_day``."""
    clock = [F.substring("requestdate", at, 2).try_cast("int") for at in (12, 15, 18)]
    return F.unix_date(request_day()).cast("long") * 86_400 + clock[0] * 3600 + clock[1] * 60 + clock[2]


def funnel_by_day(events: DataFrame) -> DataFrame:
    """Standard funnel per (request day, province)."""
    dated = events.select(request_day().alias("day"), "provincename", *FUNNEL_INPUTS)
    return funnel_report(dated, ["day", "provincename"])


SUBTOTAL_KEYS = ["provincename", "cityname", "ispname", "networkmannername"]


def funnel_subtotals(events: DataFrame) -> DataFrame:
    """The standard funnel by none, one or both of province and city, each with and without carrier and network.

    ``level`` names the columns that a row is grouped by; the others are NULL. Rows are summed at the finest level
    first, so only its few groups are repeated for the twelve levels.
    """
    regions = [SUBTOTAL_KEYS[:n] for n in range(3)]
    levels = [[*region, *isp, *network] for region in regions for isp in ([], ["ispname"]) for network in ([], ["networkmannername"])]
    finest = funnel_report(events, SUBTOTAL_KEYS)
    level = F.concat_ws(",", *[F.when(F.grouping(key) == 0, F.lit(key)) for key in SUBTOTAL_KEYS])
    sums = finest.groupingSets(levels, *SUBTOTAL_KEYS).agg(level.alias("level"), *[F.sum(m).alias(m) for m in MEASURES])
    return sums.select("level", *SUBTOTAL_KEYS, *MEASURES)
