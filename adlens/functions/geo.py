"""Coordinates: the service bounding box and the 8-character geohash.

A point is in the box when ``lat`` and ``long`` both parse as decimal
numbers after trimming surrounding spaces and 3 <= lat <= 54,
73 <= long <= 136. Points are compared as the original strings elsewhere,
so ``73`` and ``73.0`` are different points with the same cell.

Geohash: x = floor((long + 180) / 360 * 2^20), y = floor((lat + 90) / 180 * 2^20);
interleave their bits from the top, longitude first, into 40 bits and write
each 5 bits, high first, in the geohash alphabet. It is built from integer
shifts and masks, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import col

# The geohash base-32 alphabet, in digit order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

LAT_RANGE = (3.0, 54.0)
LONG_RANGE = (73.0, 136.0)

EARTH_RADIUS = 6_371_000.0  # metres


def parse_coordinate(c: str | Column) -> Column:
    """Trimmed decimal text as a double, else NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(DECIMAL), t.try_cast("double"))


def in_box(lat: str | Column = "lat", long: str | Column = "long") -> Column:
    """True for parseable in-box points; never NULL."""
    la, lo = parse_coordinate(lat), parse_coordinate(long)
    cond = la.between(*LAT_RANGE) & lo.between(*LONG_RANGE)
    return F.coalesce(cond, F.lit(False))


# Bit spreading of a 10-bit number: bit j moves to bit 2j (Morton order),
# tabulated for 0..1023 by that rule.
SPREAD10 = [sum(((i >> j) & 1) << (2 * j) for j in range(10)) for i in range(1024)]

# Digits Spark's base conversion writes for base 32, in digit order.
CONV_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def _spread20(v: Column) -> Column:
    """Spread the 20 low bits of ``v`` to the even bit positions (NULL when
    ``v`` is outside 0..2^20-1). ``v`` is read twice, never more."""
    table = F.array(*[F.lit(x) for x in SPREAD10]).cast("array<bigint>")
    hi = F.get(table, F.shiftright(v, 10).cast("int"))
    lo = F.get(table, v.bitwiseAND(F.lit(1023)).cast("int"))
    inside = (v >= 0) & (v < (1 << 20))
    return F.when(inside, F.shiftleft(hi, 20).bitwiseOR(lo))


def geohash8(lat: str | Column = "lat", long: str | Column = "long") -> Column:
    """8-character geohash of the point; NULL when not parseable or off the globe.

    The 40-bit interleaved cell number is written in base 32 with Spark's
    ``conv`` and its digits mapped to the geohash alphabet, so the expression
    stays linear in size and inside whole-stage codegen.
    """
    la, lo = parse_coordinate(lat), parse_coordinate(long)
    x = F.floor((lo + 180) / 360 * (1 << 20)).cast("bigint")
    y = F.floor((la + 90) / 180 * (1 << 20)).cast("bigint")
    code = F.shiftleft(_spread20(x), 1).bitwiseOR(_spread20(y))
    digits = F.lpad(F.conv(code.cast("string"), 10, 32), 8, "0")
    return F.translate(digits, CONV_BASE32_DIGITS, GEOHASH_ALPHABET)


def cell_centre(geohash: str | Column = "geohash") -> tuple[Column, Column]:
    """Latitude and longitude of the middle of an 8-character geohash cell; NULL for any other text."""
    c = col(geohash)
    digits = F.when(c.rlike(rf"\A[{GEOHASH_ALPHABET}]{{8}}\z"), F.translate(c, GEOHASH_ALPHABET, CONV_BASE32_DIGITS))
    bits = F.lpad(F.conv(digits, 32, 2), 40, "0")
    # Longitude and latitude take turns, longitude first.
    y, x = (F.conv(F.regexp_replace(bits, pair, "$1"), 2, 10).cast("double") for pair in (".(.)", "(.)."))
    return (y + 0.5) / (1 << 20) * 180 - 90, (x + 0.5) / (1 << 20) * 360 - 180


def sphere_distance(lat: Column, long: Column, other_lat: Column, other_long: Column) -> Column:
    """Metres between two points along the surface of a sphere of the Earth's size."""
    half = lambda a, b: F.sin(F.radians(a - b) / 2) ** 2
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(long, other_long)
    return 2 * EARTH_RADIUS * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))


def with_geohash(df: DataFrame, lat: str = "lat", long: str = "long", name: str = "geohash",
                 in_box_only: bool = True) -> DataFrame:
    """Add the 8-character geohash of (lat, long) as column ``name``: NULL
    when a coordinate does not parse and, with ``in_box_only``, for points
    outside the box."""
    cell = geohash8(lat, long)
    return df.withColumn(name, F.when(in_box(lat, long), cell) if in_box_only else cell)
