"""Login and payment statistics over the JSON-lines log.

Lines are parsed with a declared all-text schema (a field's text is a
string's content or a number's literal); malformed lines are set aside, not
guessed at. One province can hold a third of all lines: the counts are
grouped aggregations whose partial aggregate absorbs that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.numbers import decimal_number, strict_int
from adlens.functions.text import STRICT_JSON, is_blank, trim_whitespace

LOGIN_FIELDS = ["terminal", "province", "status", "money", "amount"]
# A field's bare JSON number; in quotes, the reader keeps its text as written.
BARE_NUMBER = r'("(?:' + "|".join(LOGIN_FIELDS) + r')"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])'
LOGIN_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in LOGIN_FIELDS])


def _parsed(lines: DataFrame, column: str = "line") -> DataFrame:
    text = trim_whitespace(F.col(column))
    # The reader stops after the first JSON value. Read as the only element of
    # an array, a line with anything after its object is malformed.
    quoted = F.regexp_replace(text, BARE_NUMBER, '$1"$2"')
    elements = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), T.ArrayType(LOGIN_SCHEMA), STRICT_JSON)
    good = F.col("text").rlike(r"(?s)\A\{.*\}\z") & (F.size("elements") == 1) & F.get("elements", F.lit(0)).isNotNull()
    return (
        lines.select(F.col(column).alias("line"), text.alias("text"), elements.alias("elements"))
        .select("line", F.get("elements", F.lit(0)).alias("p"), F.coalesce(good, F.lit(False)).alias("ok"))
    )


def parse_login_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Typed login rows ``terminal, province, status, money, amount``."""
    return _parsed(lines, column).where("ok").select(*[F.col("p")[f].alias(f) for f in LOGIN_FIELDS])


def malformed_login_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """The lines set aside by ``parse_login_lines``, verbatim."""
    return _parsed(lines, column).where(~F.col("ok")).select("line")


def terminal_counts(logins: DataFrame) -> DataFrame:
    """``terminal, times``: rows per terminal text, whatever their status."""
    return logins.groupBy("terminal").agg(F.count(F.lit(1)).alias("times"))


def top_provinces(logins: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` provinces with most rows, ties by province (NULL first)."""
    counts = logins.groupBy("province").agg(F.count(F.lit(1)).alias("times"))
    return counts.orderBy(F.desc("times"), F.asc_nulls_first("province")).limit(k)


def payment_total(logins: DataFrame) -> DataFrame:
    """``totalMoney``: sum of money plus sum of amount over rows whose status
    parses to 1, as doubles; NULL if either sum has no value."""
    paid = logins.where(decimal_number("status") == 1)
    return paid.agg((F.sum(decimal_number("money")) + F.sum(decimal_number("amount"))).alias("totalMoney"))


def payment_total_first_present(logins: DataFrame) -> DataFrame:
    """``totalMoney`` as a long: each row whose status is exactly '1' pays
    its money if not blank, else its amount if not blank, else 0; a chosen
    text that is not a 32-bit integer pays 0."""
    chosen = F.when(~is_blank("money"), F.col("money")).when(~is_blank("amount"), F.col("amount"))
    value = F.coalesce(strict_int(chosen).cast("bigint"), F.lit(0).cast("bigint"))
    paid = logins.where(F.col("status") == "1")
    return paid.agg(F.coalesce(F.sum(value), F.lit(0).cast("bigint")).alias("totalMoney"))


def read_login_text(spark, path: str) -> DataFrame:
    """Raw JSON-lines login files as a ``line`` table (parse it with
    ``parse_login_lines``; malformed lines stay visible to
    ``malformed_login_lines`` instead of being dropped by the reader)."""
    return spark.read.text(path).withColumnRenamed("value", "line")
