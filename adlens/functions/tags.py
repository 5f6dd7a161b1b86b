"""Tag generators: Column expressions yielding ``array<struct<tag, weight>>``.

Every generator returns a non-NULL array (possibly empty) so that generators
can be concatenated and turned into rows with ``inline``. Weights are 1
unless stated otherwise.

Generators that need a lookup read a column the caller joined in first:
``tags_app`` and ``tags_app_compact`` read the dictionary name column, and
keyword tags leave stop-word removal to the caller (a join), because the
stop-word list is a table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import is_blank, is_empty, split_drop_trailing, utf16_length

TAG_TYPE = "struct<tag:string,weight:bigint>"
TAGS_TYPE = f"array<{TAG_TYPE}>"


def tag(name: Column, weight: int | Column = 1) -> Column:
    w = weight if isinstance(weight, Column) else F.lit(weight)
    return F.named_struct(F.lit("tag"), name.cast("string"), F.lit("weight"), w.cast("bigint"))


def no_tags() -> Column:
    return F.array().cast(TAGS_TYPE)


def tag_if(cond: Column, name: Column, weight: int | Column = 1) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.array(tag(name, weight))).otherwise(no_tags())


def tags_ad_slot_type() -> Column:
    """LC plus the ad-slot type with at least two digits, when it is > 0."""
    t = F.col("adspacetype")
    return tag_if(t > 0, F.format_string("LC%02d", t))


def tags_ad_slot_name() -> Column:
    """LN plus the ad-slot name unless blank."""
    return tag_if(~is_blank("adspacetypename"), F.concat(F.lit("LN"), F.col("adspacetypename")))


def tags_channel() -> Column:
    """CN plus the ad platform provider id unless NULL."""
    c = F.col("adplatformproviderid")
    return tag_if(c.isNotNull(), F.concat(F.lit("CN"), c.cast("string")))


def tags_app(dictionary_name: str = "dict_appname", miss: str = "unknown") -> Column:
    """'APP ' plus the app name, a blank name resolved through the dictionary."""
    name = F.when(is_blank("appname"), F.coalesce(F.col(dictionary_name), F.lit(miss))).otherwise(F.col("appname"))
    return F.array(tag(F.concat(F.lit("APP "), name)))


def tags_os() -> Column:
    """Operating system code tag."""
    c = F.col("client")
    code = (
        F.when(c == 1, "D00010001").when(c == 2, "D00010002").when(c == 3, "D00010003").otherwise("D00010004")
    )
    return F.array(tag(code))


def tags_network() -> Column:
    """Network tag, matched ignoring case; none when the name is blank."""
    n = F.upper(F.col("networkmannername"))
    code = (
        F.when(n == "WIFI", "D00020001")
        .when(n == "4G", "D00020002")
        .when(n == "3G", "D00020003")
        .when(n == "2G", "D00020004")
        .otherwise("D00020005")
    )
    return tag_if(~is_blank("networkmannername"), code)


def tags_carrier() -> Column:
    """Carrier code tag from ispid."""
    c = F.col("ispid")
    code = F.when(c == 1, "D00030001").when(c == 2, "D00030002").when(c == 3, "D00030003").otherwise("D00030004")
    return F.array(tag(code))


def keyword_candidates() -> Column:
    """Items of ``keywords`` split on '|' with 3 to 8 UTF-16 units, untrimmed,
    repeats kept; NULL keywords give none. Stop words are not removed here."""
    items = F.split(F.coalesce(F.col("keywords"), F.lit("")), r"\|", -1)
    return F.filter(items, lambda w: (utf16_length(w) >= 3) & (utf16_length(w) <= 8))


def tags_location() -> Column:
    """ZP plus province and ZC plus city, both only if the province is
    neither NULL nor '' (an empty city gives a bare ZC)."""
    guard = ~is_empty("provincename")
    return F.when(
        guard,
        F.array(
            tag(F.concat(F.lit("ZP"), F.col("provincename"))),
            tag(F.concat(F.lit("ZC"), F.coalesce(F.col("cityname"), F.lit("")))),
        ),
    ).otherwise(no_tags())


def tags_location_independent() -> Column:
    """ZP plus province and ZC plus city, each guarded by its own column."""
    return F.concat(
        tag_if(~is_blank("provincename"), F.concat(F.lit("ZP"), F.col("provincename"))),
        tag_if(~is_blank("cityname"), F.concat(F.lit("ZC"), F.col("cityname"))),
    )


def tags_app_compact(dictionary_name: str = "dict_appname", miss: str = "未知") -> Column:
    """APP plus the name with no space. Looks up only a blank name with a
    non-blank appid; a miss gives APP未知. NULL names print as ''."""
    lookup = is_blank("appname") & ~is_blank("appid")
    name = F.when(lookup, F.coalesce(F.col(dictionary_name), F.lit(miss))).otherwise(
        F.coalesce(F.col("appname"), F.lit(""))
    )
    return F.array(tag(F.concat(F.lit("APP"), name)))


# Labelled, weighted device tags: (value, tag, weight) per column, exact
# case-sensitive matching, then the tag and weight used for anything else.
DEVICE_WEIGHTED_RULES = {
    "client": (
        [(1, "Android D00010001", 1), (2, "IOS D00010002", 2), (3, "WinPhone D00010003", 3)],
        ("其他 D00010004", 4),
    ),
    "networkmannername": (
        [("Wifi", "WIFI D00020001", 1), ("4G", "4G D00020002", 2), ("3G", "3G D00020003", 3), ("2G", "2G D00020004", 4)],
        ("其他 D00020005", 4),
    ),
    "ispname": (
        [("移动", "移 动 D00030001", 1), ("联通", "联 通 D00030002", 1), ("电信", "电 信 D00030003", 1)],
        ("其他 D00030004", 1),
    ),
}


def tags_device_weighted() -> Column:
    """Three labelled, weighted tags: system, network and carrier."""
    out = []
    for column, (cases, (other_tag, other_weight)) in DEVICE_WEIGHTED_RULES.items():
        expr = None
        for value, name, weight in cases:
            cond = F.col(column) == F.lit(value)
            expr = (F.when(cond, tag(F.lit(name), weight)) if expr is None else expr.when(cond, tag(F.lit(name), weight)))
        out.append(expr.otherwise(tag(F.lit(other_tag), other_weight)))
    return F.array(*out)


def tags_business(business: str | Column = "business") -> Column:
    """Business-district names of the row's cell, split on ';' with trailing
    empty items dropped, each a tag without prefix; none when blank."""
    b = F.col(business) if isinstance(business, str) else business
    names = split_drop_trailing(b, ";")
    return F.when(is_blank(b), no_tags()).otherwise(F.transform(names, lambda n: tag(n)))


def id_tags(ids: Column) -> Column:
    """Each ID of an array as a tag of weight 0."""
    return F.transform(ids, lambda i: tag(i, 0))
