"""Report jobs over the ad log: row counts and funnel reports.

Each job is a function of ``(spark, tables_dir)`` returning the report
DataFrame; the ``run_*`` functions also write it where the report is
delivered (report table, JSON lines or text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import reports as R
from adlens.operators.bids import bid_win_curve as win_curve
from adlens.operators.prices import unusual_win_prices as win_prices
from adlens.plans.sqltext import EXCLUSIVE_MEASURES, STANDARD_MEASURES
from adlens.sources import sinks
from adlens.sources.tables import read_ad_log


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ad_log(spark, tables_dir)


# ---- row counts -------------------------------------------------------------


def region_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per province and city (report table ``rpt_pc_count``)."""
    return R.region_counts(_events(spark, tables_dir))


def region_count_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per province and city, largest count first (delivered as JSON lines)."""
    return R.sort_region_counts(R.region_counts(_events(spark, tables_dir)))


def region_count_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per province and city, largest first (delivered as tab-separated text)."""
    return region_count_json(spark, tables_dir)


def region_count_default_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per province and city, a missing city reported as 未知."""
    return R.region_counts_default_city(_events(spark, tables_dir))


def run_region_count_report(spark: SparkSession, tables_dir: str, report_root: str, mode: str = "append") -> str:
    return sinks.write_report_table(region_count_report(spark, tables_dir), report_root, "rpt_pc_count", mode)


def run_region_count_json(spark: SparkSession, tables_dir: str, output: str) -> None:
    sinks.write_json_lines(region_count_json(spark, tables_dir), output, mode="append")


def run_region_count_tsv(spark: SparkSession, tables_dir: str, output: str) -> None:
    lines = sinks.tsv_lines(region_count_tsv(spark, tables_dir), ["ct", "provincename", "cityname"])
    sinks.write_text_lines(lines, output)


REGION_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS ct, provincename, cityname FROM ad_log GROUP BY provincename, cityname
"""

REGION_COUNT_DEFAULT_CITY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS ct, provincename,
  CASE WHEN cityname IS NULL OR cityname = '' THEN '未知' ELSE cityname END AS cityname
FROM ad_log GROUP BY 2, 3
"""

# ---- funnel reports ---------------------------------------------------------


def funnel_by_region_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report: nine standard funnel measures per province and city."""
    return R.funnel_report(_events(spark, tables_dir), ["provincename", "cityname"])


def funnel_by_region_exclusive_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive-rule funnel per province and city, counts as doubles."""
    return R.funnel_report(_events(spark, tables_dir), ["provincename", "cityname"], "exclusive", True)


def funnel_by_carrier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel per carrier name (report table ``rpt_terminal``)."""
    return R.funnel_report(_events(spark, tables_dir), ["ispname"])


def funnel_by_network_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel per network name, case-sensitive (``rpt_network``)."""
    return R.funnel_report(_events(spark, tables_dir), ["networkmannername"])


def funnel_by_device_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel per raw device-type code, labelled (``rpt_device``)."""
    return R.funnel_by_device(_events(spark, tables_dir))


def funnel_by_os_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel per raw client code, labelled (``rpt_os``)."""
    return R.funnel_by_os(_events(spark, tables_dir))


def funnel_by_channel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel per ad platform provider id (``rpt_channel``)."""
    return R.funnel_report(_events(spark, tables_dir), ["adplatformproviderid"])


def funnel_by_app_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard funnel per logged app name, without 其他 (``rpt_media2``)."""
    return R.funnel_by_app(_events(spark, tables_dir))


def funnel_all_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All per-dimension funnels from one read, in one long table."""
    return R.funnel_all_dimensions(_events(spark, tables_dir))


def funnel_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily funnel per province by request time."""
    return R.funnel_by_day(_events(spark, tables_dir))


def funnel_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The funnel with all subtotals over region, carrier and network."""
    return R.funnel_subtotals(_events(spark, tables_dir))


def unusual_win_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which ads in a province were won at prices far from those of the day before."""
    return win_prices(_events(spark, tables_dir))


def bid_win_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the chance to win a bid rises with its price on each ad platform."""
    return win_curve(_events(spark, tables_dir))


# Report jobs that are delivered as report tables, with their table names.
REPORT_TABLES = {
    "rpt_pc_count": region_count_report,
    "rpt_ll": funnel_by_region_report,
    "rpt_terminal": funnel_by_carrier_report,
    "rpt_network": funnel_by_network_report,
    "rpt_device": funnel_by_device_report,
    "rpt_os": funnel_by_os_report,
    "rpt_channel": funnel_by_channel_report,
    "rpt_media2": funnel_by_app_report,
}


def run_report_table(spark: SparkSession, tables_dir: str, table: str, report_root: str, mode: str = "append") -> str:
    """Compute one report and append it to its report table."""
    return sinks.write_report_table(REPORT_TABLES[table](spark, tables_dir), report_root, table, mode)


def run_funnel_by_region_exclusive_text(spark: SparkSession, tables_dir: str, output: str) -> None:
    lines = sinks.report_text_lines(funnel_by_region_exclusive_text(spark, tables_dir), ["provincename", "cityname"])
    sinks.write_text_lines(lines, output)


def _funnel_sql(keys: str, measures: str = STANDARD_MEASURES, where: str = "TRUE") -> str:
    return f"SELECT {keys}, {measures} FROM ad_log WHERE {where} GROUP BY ALL"


FUNNEL_BY_REGION_SQL = _funnel_sql("provincename, cityname")
FUNNEL_BY_REGION_EXCLUSIVE_SQL = _funnel_sql("provincename, cityname", EXCLUSIVE_MEASURES)
FUNNEL_BY_CARRIER_SQL = _funnel_sql("ispname")
FUNNEL_BY_NETWORK_SQL = _funnel_sql("networkmannername")
FUNNEL_BY_CHANNEL_SQL = _funnel_sql("adplatformproviderid")
FUNNEL_BY_APP_SQL = _funnel_sql("appname", where="appname IS NOT NULL AND appname <> '其他'")
FUNNEL_BY_DEVICE_SQL = f"""
SELECT devicetype, CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS devicename, {STANDARD_MEASURES}
FROM ad_log GROUP BY devicetype
"""
FUNNEL_BY_OS_SQL = f"""
SELECT client, CASE client WHEN 1 THEN 'Android' WHEN 2 THEN 'iOS' WHEN 3 THEN 'wp' ELSE '其他' END AS client_os, {STANDARD_MEASURES}
FROM ad_log GROUP BY client
"""
FUNNEL_ALL_DIMENSIONS_SQL = f"""
WITH long_form AS (
  SELECT 'province' AS dimension, provincename AS value, * FROM ad_log
  UNION ALL SELECT 'city', cityname, * FROM ad_log
  UNION ALL SELECT 'carrier', ispname, * FROM ad_log
  UNION ALL SELECT 'network', networkmannername, * FROM ad_log
  UNION ALL SELECT 'device', CAST(devicetype AS VARCHAR), * FROM ad_log
  UNION ALL SELECT 'os', CAST(client AS VARCHAR), * FROM ad_log
  UNION ALL SELECT 'channel', CAST(adplatformproviderid AS VARCHAR), * FROM ad_log
  UNION ALL SELECT 'app', appname, * FROM ad_log
)
SELECT dimension, value, {STANDARD_MEASURES} FROM long_form GROUP BY dimension, value
"""


def funnel_by_day_sql(source: str = "ad_log") -> str:
    """Reference SQL for the daily funnel of the rows of ``source``."""
    return f"""
SELECT CASE WHEN regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN CAST(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') AS DATE) END AS day,
       provincename, {STANDARD_MEASURES}
FROM {source} GROUP BY 1, 2
"""


FUNNEL_BY_DAY_SQL = funnel_by_day_sql()

FUNNEL_SUBTOTALS_SQL = f"""
SELECT concat_ws(',', CASE WHEN grouping(provincename) = 0 THEN 'provincename' END, CASE WHEN grouping(cityname) = 0 THEN 'cityname' END,
                 CASE WHEN grouping(ispname) = 0 THEN 'ispname' END, CASE WHEN grouping(networkmannername) = 0 THEN 'networkmannername' END) AS level,
  provincename, cityname, ispname, networkmannername, {STANDARD_MEASURES}
FROM ad_log GROUP BY ROLLUP (provincename, cityname), CUBE (ispname, networkmannername)
HAVING count(*) > 0
"""

#: A request's time as DuckDB reads it, NULL unless it is exactly YYYY-MM-DD HH:MM:SS.
REQUEST_TIME_SQL = """
CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
     THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END
"""
UNUSUAL_WIN_PRICES_SQL = f"""
WITH w AS (
  SELECT provincename AS p, left(requestdate, 13) AS hour, date_trunc('hour', {REQUEST_TIME_SQL}) AS t, winprice AS x FROM ad_log
  WHERE iswin = 1 AND isfinite(winprice) AND {REQUEST_TIME_SQL} IS NOT NULL
),
h AS (SELECT p, hour, t, count(*) AS wins FROM w GROUP BY ALL),
e AS (SELECT h.p, h.t, w.x FROM h JOIN w ON h.p IS NOT DISTINCT FROM w.p AND w.t < h.t AND w.t >= h.t - INTERVAL 24 HOUR),
u AS (SELECT p, t, median(x) AS usual FROM e GROUP BY ALL HAVING count(*) >= 20),
s AS (SELECT u.p, u.t, u.usual, median(abs(e.x - u.usual)) AS spread FROM u JOIN e ON u.p IS NOT DISTINCT FROM e.p AND u.t = e.t GROUP BY ALL),
f AS (SELECT s.p, s.t, usual, spread, count(*) FILTER (WHERE abs(w.x - usual) > 5 * spread) AS unusual
      FROM s JOIN w ON s.p IS NOT DISTINCT FROM w.p AND s.t = w.t GROUP BY ALL)
SELECT h.p AS provincename, h.hour, h.wins, f.usual, f.spread, f.unusual FROM h LEFT JOIN f ON h.p IS NOT DISTINCT FROM f.p AND h.t = f.t
"""

#: Each price's chance is the largest, over ranges that begin at or below it, of the smallest share won over their ends at or above it.
BID_WIN_CURVE_SQL = """
WITH b AS (
  SELECT adplatformproviderid AS p, bidprice AS x, count(*) AS n, count(*) FILTER (WHERE iswin = 1) AS w FROM ad_log
  WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND bidprice > 0 AND NOT isnan(bidprice) GROUP BY 1, 2
),
s AS (SELECT *, sum(n) OVER u AS upto_n, sum(w) OVER u AS upto_w FROM b WINDOW u AS (PARTITION BY p ORDER BY x)),
r AS (SELECT a.p, a.x AS low, z.x, (z.upto_w - a.upto_w + a.w) / (z.upto_n - a.upto_n + a.n) AS share FROM s a JOIN s z ON a.p IS NOT DISTINCT FROM z.p AND a.x <= z.x),
m AS (SELECT p, x, min(share) OVER (PARTITION BY p, low ORDER BY x DESC) AS least FROM r),
c AS (SELECT p, x, max(least) AS chance FROM m GROUP BY 1, 2)
SELECT c.p AS adplatformproviderid, row_number() OVER (PARTITION BY c.p ORDER BY min(c.x)) AS step, min(c.x) AS from_price, max(c.x) AS to_price,
  CAST(sum(n) AS BIGINT) AS bids, CAST(sum(w) AS BIGINT) AS wins, sum(w) / sum(n) AS chance
FROM c JOIN b ON b.p IS NOT DISTINCT FROM c.p AND b.x = c.x GROUP BY c.p, c.chance
"""
