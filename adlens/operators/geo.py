"""Geographic enrichment: points, geohash cells and business districts.

Reverse-geocoder replies are a table (one stored reply per fetch), so the
jobs make no network calls. Work that depends only on a point is done on
the distinct points, and per-cell lookups join a pre-aggregated count per
cell where the result allows it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.geo import EARTH_RADIUS, LAT_RANGE, cell_centre, in_box, parse_coordinate, sphere_distance, with_geohash
from adlens.functions.ids import primary_user_id
from adlens.functions.tags import tags_business
from adlens.functions.text import STRICT_JSON, is_blank
from adlens.operators.joins import lookup_join

# The geocoder reply fields read: status, result.business, result.pois[].tag.
REPLY_SCHEMA = T.StructType(
    [
        T.StructField("status", T.LongType()),
        T.StructField(
            "result",
            T.StructType(
                [
                    T.StructField("business", T.StringType()),
                    T.StructField("pois", T.ArrayType(T.StructType([T.StructField("tag", T.StringType())]))),
                ]
            ),
        ),
    ]
)

JSONP_WRAPPER = r"(?s)\ArenderReverse&&renderReverse\((.*)\)\z"


def distinct_coordinates(events: DataFrame) -> DataFrame:
    """Distinct in-box ``lat, long`` pairs, compared as written."""
    return events.select("lat", "long").where(in_box("lat", "long")).distinct()


def geo_cells(events: DataFrame) -> DataFrame:
    """Each distinct in-box point with its 8-character ``geohash``."""
    return with_geohash(distinct_coordinates(events), in_box_only=False)


def with_cell_business(events: DataFrame, districts: DataFrame) -> DataFrame:
    """``events`` with ``cell_business``, the stored district names of each
    in-box row's cell, for use by a tag rule."""
    names = districts.select(F.col("geohash").alias("cell"), F.col("business").alias("cell_business"))
    return lookup_join(with_geohash(events, name="cell"), names, "cell", "left")


def _parsed_reply() -> tuple[Column, Column]:
    """A stored reply (``body``, ``http_status``) parsed, and whether it is an
    answer: HTTP 200 and one JSON object with status 0."""
    body = F.col("body")
    inner = F.when(body.rlike(JSONP_WRAPPER), F.regexp_extract(body, JSONP_WRAPPER, 1)).otherwise(body)
    # As the only element of an array, a body with anything after its object is malformed.
    elements = F.from_json(F.concat(F.lit("["), inner, F.lit("]")), T.ArrayType(REPLY_SCHEMA), STRICT_JSON)
    parsed = F.when(F.size(elements) == 1, F.get(elements, F.lit(0)))
    return parsed, F.coalesce((F.col("http_status") == 200) & (parsed["status"] == 0), F.lit(False))


def geocoding_worklist(events: DataFrame, replies: DataFrame) -> DataFrame:
    """``lat, long, events``: in-box points, as written, that no stored reply
    answers, with their number of log rows."""
    points = events.where(in_box("lat", "long")).groupBy("lat", "long").agg(F.count(F.lit(1)).alias("events"))
    return points.join(replies.where(_parsed_reply()[1]).select("lat", "long"), ["lat", "long"], "left_anti")


def reply_business() -> Column:
    """Expression for the business text of a stored reply: '' unless it is an answer."""
    parsed, ok = _parsed_reply()
    business = F.translate(F.coalesce(parsed["result"]["business"], F.lit("")), ",", ";")
    poi_tags = F.array_sort(
        F.array_distinct(F.filter(F.coalesce(parsed["result"]["pois"]["tag"], F.array().cast("array<string>")),
                                  lambda t: t.isNotNull() & (t != "")))
    )
    from_pois = F.array_join(poi_tags, ";")
    value = F.when(business != "", business).otherwise(from_pois)
    return F.when(ok, value).otherwise(F.lit(""))


def extract_business_districts(replies: DataFrame) -> DataFrame:
    """``lat, long, fetched_at, business`` per stored reply."""
    return replies.select("lat", "long", "fetched_at", reply_business().alias("business"))


def build_district_dictionary(events: DataFrame, replies: DataFrame) -> DataFrame:
    """New ``geohash, business`` values for the log's in-box cells.

    Each distinct point takes the business of each of its replies ('' when
    it has none); a cell keeps the largest value in code-point order, which
    prefers any name to ''. Only distinct points are joined to replies.
    """
    points = geo_cells(events)
    values = extract_business_districts(replies).select("lat", "long", "business")
    joined = points.join(values, ["lat", "long"], "left")
    return joined.groupBy("geohash").agg(F.max(F.coalesce("business", F.lit(""))).alias("business"))


def event_business_districts(events: DataFrame, districts: DataFrame) -> DataFrame:
    """``sessionid, geohash, business`` per row (NULL outside the box or
    when the cell has no dictionary entry)."""
    cells = with_geohash(events.select("sessionid", "lat", "long")).select("sessionid", "geohash")
    return lookup_join(cells, districts.select("geohash", "business"), "geohash", "left").select(
        "sessionid", "geohash", "business"
    )


def business_district_tags(events: DataFrame, districts: DataFrame) -> DataFrame:
    """``sessionid, tag, weight``: the district names of each in-box row's cell."""
    cells = with_geohash(events.select("sessionid", "lat", "long")).select("sessionid", "geohash").where(
        F.col("geohash").isNotNull()
    )
    joined = lookup_join(cells, districts.select("geohash", "business"), "geohash", "inner")
    return joined.where(~is_blank("business")).select("sessionid", F.inline(tags_business("business")))


def events_by_business_district(events: DataFrame, districts: DataFrame) -> DataFrame:
    """``business, events``: in-box rows counted once per non-empty district
    item of their cell. Rows are counted per cell before the lookup."""
    per_cell = (
        with_geohash(events.select("lat", "long"))
        .select("geohash")
        .where(F.col("geohash").isNotNull())
        .groupBy("geohash")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = per_cell.join(districts.select("geohash", "business"), "geohash")
    items = joined.select(F.explode(F.split(F.col("business"), ";", -1)).alias("business"), "n").where(
        F.col("business") != ""
    )
    return items.groupBy("business").agg(F.sum("n").cast("bigint").alias("events"))


def geofence_audience(events: DataFrame, districts: DataFrame, metres: float = 3000.0) -> DataFrame:
    """``business, user_id, events``: users with in-box rows at most ``metres`` from the centre of a cell that names
    the district, and how many such rows they have.

    Centres and points meet in squares at least ``metres`` wide: a centre goes to its own square and the eight around
    it. Only distinct points are measured; rows are counted per user and point before they meet the districts.
    """
    tall = math.degrees(metres / EARTH_RADIUS) * 1.001
    wide = tall / math.cos(math.radians(LAT_RANGE[1] + tall))  # degrees of longitude are shortest in the north
    square = {"y": F.floor(F.col("lat") / tall), "x": F.floor(F.col("long") / wide)}
    placed = events.where(in_box("lat", "long")).select(parse_coordinate("lat").alias("lat"), parse_coordinate("long").alias("long"), primary_user_id().alias("user_id"))
    seen = placed.where("user_id is not null").groupBy("lat", "long", "user_id").agg(F.count("*").alias("events"))
    points = placed.where("user_id is not null").select("lat", "long").distinct()
    lat, long = cell_centre("geohash")
    centres = districts.select(lat.alias("lat"), long.alias("long"), F.inline(tags_business("business"))).where("lat is not null")
    for name, at in square.items():
        points, centres = points.withColumn(name, at), centres.withColumn(name, F.explode(F.array(at - 1, at, at + 1)))
    centres = centres.select("y", "x", F.col("lat").alias("centre_lat"), F.col("long").alias("centre_long"), F.col("tag").alias("business"))
    away = sphere_distance(F.col("lat"), F.col("long"), F.col("centre_lat"), F.col("centre_long"))
    near = lookup_join(points, centres, ["y", "x"], "inner").where(away <= metres).select("lat", "long", "business").distinct()
    return seen.join(near, ["lat", "long"]).groupBy("business", "user_id").agg(F.sum("events").alias("events"))


def event_counts_by_cell(events: DataFrame) -> DataFrame:
    """``geohash, events, shows, clicks`` per cell with in-box rows."""
    effective = F.col("iseffective") == 1
    cells = with_geohash(events.select("lat", "long", "requestmode", "iseffective")).where(
        F.col("geohash").isNotNull()
    )
    return cells.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce((F.col("requestmode") == 2) & effective, F.lit(False))).alias("shows"),
        F.count_if(F.coalesce((F.col("requestmode") == 3) & effective, F.lit(False))).alias("clicks"),
    )
