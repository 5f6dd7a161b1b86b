"""Login and payment log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import logins as L
from adlens.sources.tables import read_table


def logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed login log (well-formed lines only)."""
    return L.parse_login_lines(read_table(spark, tables_dir, "login_lines"))


def parse_login_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed login rows; malformed lines are set aside."""
    return logins(spark, tables_dir)


def malformed_login_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines ``parse_login_lines`` sets aside, for inspection."""
    return L.malformed_login_lines(read_table(spark, tables_dir, "login_lines"))


def login_terminal_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per terminal, whatever their status."""
    return L.terminal_counts(logins(spark, tables_dir))


def login_top_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two provinces with the most rows."""
    return L.top_provinces(logins(spark, tables_dir), 2)


def login_payment_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money plus amount over successful rows, as doubles."""
    return L.payment_total(logins(spark, tables_dir))


def login_payment_total_first_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money, else amount, over rows with status '1', as integers."""
    return L.payment_total_first_present(logins(spark, tables_dir))


# Parsed login rows: trimmed lines that are one JSON object, fields as text.
LOGINS_SQL = """
WITH t AS (SELECT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM login_lines),
j AS (SELECT CAST(t AS JSON) AS j FROM t WHERE t <> '' AND json_valid(t) AND json_type(CAST(t AS JSON)) = 'OBJECT')
SELECT json_extract_string(j, '$.terminal') AS terminal, json_extract_string(j, '$.province') AS province,
       json_extract_string(j, '$.status') AS status, json_extract_string(j, '$.money') AS money,
       json_extract_string(j, '$.amount') AS amount
FROM j
"""

_NUMBER = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"


def _decimal(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN CAST({t} AS DOUBLE) END"


def _strict_int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


PARSE_LOGIN_LINES_SQL = LOGINS_SQL
LOGIN_TERMINAL_COUNTS_SQL = f"SELECT terminal, CAST(count(*) AS BIGINT) AS times FROM ({LOGINS_SQL}) GROUP BY terminal"
LOGIN_TOP_PROVINCES_SQL = f"""
SELECT province, CAST(count(*) AS BIGINT) AS times FROM ({LOGINS_SQL}) GROUP BY province
ORDER BY times DESC, province ASC NULLS FIRST LIMIT 2
"""
LOGIN_PAYMENT_TOTAL_SQL = f"""
SELECT sum({_decimal('money')}) + sum({_decimal('amount')}) AS "totalMoney"
FROM ({LOGINS_SQL}) WHERE {_decimal('status')} = 1
"""
LOGIN_PAYMENT_TOTAL_FIRST_PRESENT_SQL = f"""
SELECT CAST(coalesce(sum(coalesce({_strict_int('chosen')}, 0)), 0) AS BIGINT) AS "totalMoney" FROM (
  SELECT CASE WHEN NOT (money IS NULL OR regexp_full_match(money, '\\s*')) THEN money
              WHEN NOT (amount IS NULL OR regexp_full_match(amount, '\\s*')) THEN amount END AS chosen
  FROM ({LOGINS_SQL}) WHERE status = '1'
)
"""
MALFORMED_LOGIN_LINES_SQL = """
WITH t AS (SELECT line, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM login_lines)
SELECT line FROM t
WHERE NOT CASE WHEN t <> '' AND json_valid(t) THEN json_type(CAST(t AS JSON)) = 'OBJECT' ELSE false END
"""
