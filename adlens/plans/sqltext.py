"""Shared fragments of the reference SQL texts (DuckDB dialect).

Each plan module states, beside its jobs, SQL that computes the same result
over the same tables registered as views under their table names. Tests run
that SQL in DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

# Java whitespace as an RE2 class: tab, LF, VT, FF, CR, the file/group/
# record/unit separators, space, and the Unicode space separators other than
# the no-break spaces U+00A0, U+2007 and U+202F.
JAVA_WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"
)


def blank(c: str) -> str:
    """SQL test: NULL or whitespace only."""
    return f"({c} IS NULL OR regexp_full_match({c}, '{JAVA_WHITESPACE_CLASS}*'))"


def empty(c: str) -> str:
    """SQL test: NULL or ''."""
    return f"({c} IS NULL OR {c} = '')"


def utf16_len(c: str) -> str:
    return f"(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


STANDARD_MEASURES = """
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS BIGINT) AS ysrequest,
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS BIGINT) AS yxrequest,
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS BIGINT) AS adrequest,
  CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS BIGINT) AS cybid,
  CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS BIGINT) AS cybidsuccees,
  CAST(count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS BIGINT) AS shows,
  CAST(count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS BIGINT) AS clicks,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN coalesce(winprice, 0) / 1000 ELSE 0.0 END) AS DOUBLE) AS dapcost,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN coalesce(adpayment, 0) / 1000 ELSE 0.0 END) AS DOUBLE) AS dsppayment
"""

EXCLUSIVE_MEASURES = """
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode IN (1, 2, 3)) AS DOUBLE) AS ysrequest,
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode IN (2, 3)) AS DOUBLE) AS yxrequest,
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS DOUBLE) AS adrequest,
  CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS DOUBLE) AS cybid,
  CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 AND isbid <> 1) AS DOUBLE) AS cybidsuccees,
  CAST(count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS DOUBLE) AS shows,
  CAST(count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS DOUBLE) AS clicks,
  0.0::DOUBLE AS dapcost,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND isbid <> 1 THEN coalesce(adpayment, 0) / 1000 ELSE 0.0 END) AS DOUBLE) AS dsppayment
"""


def app_dictionary_sql(min_fields: int) -> str:
    """Parsed app dictionary: unique appid, the largest line_no winning."""
    return f"""
SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM app_dir_lines)
WHERE len(f) >= {min_fields}
GROUP BY 1
"""


def stop_words_sql() -> str:
    return "SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL"


PRIMARY_COLUMNS = [
    ("imei", "TM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OD"), ("androidid", "AOD"),
]
ALL_COLUMNS = [
    ("imei", "TM"), ("mac", "MC"), ("idfa", "ID"), ("androidid", "AD"), ("openudid", "OU"),
]


def _expand(order):
    return [(b + s, p + l) for s, l in [("", ""), ("md5", "M"), ("sha1", "S")] for b, p in order]


def has_id_sql() -> str:
    return "(" + " OR ".join(f"NOT {empty(c)}" for c, _ in _expand(PRIMARY_COLUMNS)) + ")"


def primary_id_sql() -> str:
    parts = [f"CASE WHEN NOT {blank(c)} THEN '{p}：' || {c} END" for c, p in _expand(PRIMARY_COLUMNS)]
    return "coalesce(" + ", ".join(parts) + ")"


def all_ids_sql() -> str:
    parts = [f"CASE WHEN NOT {empty(c)} THEN '{p}:' || {c} END" for c, p in _expand(ALL_COLUMNS)]
    return "list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL)"


def event_tags_sql(key: str = "sessionid", where: str = "TRUE", source: str = "ad_log") -> str:
    """Tag rows (key, tag, weight) of every row of ``source``."""
    dict_sql = app_dictionary_sql(5)
    bl = blank
    return f"""
WITH d AS ({dict_sql}),
sw AS ({stop_words_sql()}),
ev AS (SELECT e.*, d.appname AS dict_appname FROM {source} e LEFT JOIN d ON e.appid = d.appid WHERE {where}),
base AS (
  SELECT {key} AS k, 'LC' || lpad(CAST(adspacetype AS VARCHAR), 2, '0') AS tag FROM ev WHERE adspacetype > 0 AND adspacetype < 100
  UNION ALL SELECT {key}, 'LC' || CAST(adspacetype AS VARCHAR) FROM ev WHERE adspacetype >= 100
  UNION ALL SELECT {key}, 'LN' || adspacetypename FROM ev WHERE NOT {bl('adspacetypename')}
  UNION ALL SELECT {key}, 'CN' || CAST(adplatformproviderid AS VARCHAR) FROM ev WHERE adplatformproviderid IS NOT NULL
  UNION ALL SELECT {key}, 'APP ' || CASE WHEN {bl('appname')} THEN coalesce(dict_appname, 'unknown') ELSE appname END FROM ev
  UNION ALL SELECT {key}, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END FROM ev
  UNION ALL SELECT {key}, CASE upper(networkmannername) WHEN 'WIFI' THEN 'D00020001' WHEN '4G' THEN 'D00020002'
      WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END FROM ev WHERE NOT {bl('networkmannername')}
  UNION ALL SELECT {key}, CASE ispid WHEN 1 THEN 'D00030001' WHEN 2 THEN 'D00030002' WHEN 3 THEN 'D00030003' ELSE 'D00030004' END FROM ev
  UNION ALL SELECT {key}, 'ZP' || provincename FROM ev WHERE NOT {empty('provincename')}
  UNION ALL SELECT {key}, 'ZC' || coalesce(cityname, '') FROM ev WHERE NOT {empty('provincename')}
  UNION ALL SELECT k, 'K' || w FROM (
      SELECT {key} AS k, unnest(string_split(keywords, '|')) AS w FROM ev WHERE keywords IS NOT NULL
  ) WHERE {utf16_len('w')} BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM sw)
)
SELECT k, tag, CAST(1 AS BIGINT) AS weight FROM base
"""
