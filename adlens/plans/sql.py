"""Run caller-supplied SQL over tables registered under names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.sources.tables import read_ad_log

# The default statement of ``sql_over_events``: the province and city funnel,
# written as SQL over the ad log registered as ``log``.
FUNNEL_BY_REGION_STATEMENT = """
SELECT provincename, cityname,
  count_if(requestmode = 1 AND processnode >= 1) AS ysrequest,
  count_if(requestmode = 1 AND processnode >= 2) AS yxrequest,
  count_if(requestmode = 1 AND processnode = 3) AS adrequest,
  count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1) AS cybid,
  count_if(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid != 0) AS cybidsuccees,
  count_if(requestmode = 2 AND iseffective = 1) AS shows,
  count_if(requestmode = 3 AND iseffective = 1) AS clicks,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN coalesce(winprice, 0) / 1000 ELSE 0.0 END) AS dapcost,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN coalesce(adpayment, 0) / 1000 ELSE 0.0 END) AS dsppayment
FROM log
GROUP BY provincename, cityname
"""


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], statement: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run
    ``statement``; Catalyst plans it like the equivalent DataFrame code."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def sql_over_events(spark: SparkSession, tables_dir: str, statement: str = FUNNEL_BY_REGION_STATEMENT,
                    view: str = "log") -> DataFrame:
    """Run ``statement`` over the ad log registered as ``view``."""
    return run_sql(spark, {view: read_ad_log(spark, tables_dir)}, statement)
