"""Device identifiers of an ad-log row.

Fifteen ID columns: imei, mac, idfa, openudid and androidid, each raw, as
md5 and as sha1. Two conventions are in use and both are kept:

- the *primary* user key: the first non-blank ID in the order imei, mac,
  idfa, openudid, androidid (then the md5 and sha1 forms), written as prefix,
  a full-width colon U+FF1A and the ID;
- *all* IDs of a row: every non-empty ID in the order imei, mac, idfa,
  androidid, openudid (then md5, then sha1), each as prefix, ASCII colon, ID.

md5 appends ``M`` to the prefix and sha1 appends ``S``. IDs are never
trimmed, case-folded or hashed: raw and hashed forms of one handset link
only by sharing a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import is_blank, is_empty

# Raw ID columns with their primary-key prefixes, in primary-key order.
PRIMARY_ORDER = [("imei", "TM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OD"), ("androidid", "AOD")]
# Raw ID columns with their all-IDs prefixes, in all-IDs order.
ALL_IDS_ORDER = [("imei", "TM"), ("mac", "MC"), ("idfa", "ID"), ("androidid", "AD"), ("openudid", "OU")]
# Hashed forms: column suffix and the letter appended to the prefix.
HASH_FORMS = [("", ""), ("md5", "M"), ("sha1", "S")]

PRIMARY_SEPARATOR = "："
ALL_IDS_SEPARATOR = ":"


def _expand(order: list[tuple[str, str]]) -> list[tuple[str, str]]:
    return [(base + suffix, prefix + letter) for suffix, letter in HASH_FORMS for base, prefix in order]


PRIMARY_COLUMNS = _expand(PRIMARY_ORDER)
ALL_IDS_COLUMNS = _expand(ALL_IDS_ORDER)
ID_COLUMNS = [c for c, _ in PRIMARY_COLUMNS]


def has_device_id() -> Column:
    """True when any of the 15 ID columns is neither NULL nor ''."""
    out = F.lit(False)
    for c in ID_COLUMNS:
        out = out | ~is_empty(c)
    return out


def primary_user_id() -> Column:
    """First non-blank ID with its prefix and full-width colon, else NULL."""
    return F.coalesce(
        *[F.when(~is_blank(c), F.concat(F.lit(p + PRIMARY_SEPARATOR), F.col(c))) for c, p in PRIMARY_COLUMNS]
    )


def all_user_ids() -> Column:
    """Array of every non-empty ID (whitespace-only counts), prefixed."""
    return F.filter(
        F.array(*[F.when(~is_empty(c), F.concat(F.lit(p + ALL_IDS_SEPARATOR), F.col(c))) for c, p in ALL_IDS_COLUMNS]),
        lambda x: x.isNotNull(),
    )
