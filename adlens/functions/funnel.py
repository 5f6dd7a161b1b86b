"""The nine ad-funnel measures as aggregate expressions.

Two rule sets give different numbers and both are in use:

- ``standard``: the rules of the SQL reports.
- ``exclusive``: the rules of the row-by-row reports. They ignore
  ``processnode`` above 3, let a bid on a row hide its win, and their cost
  measure is always 0 (the original divides the win *flag* by 1000). They
  are kept because published numbers were produced with them.

``billable`` means ``iseffective = 1 AND isbilling = 1``. A NULL in any test
counts as false and a NULL price adds 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output names of the nine measures, in report order (seven counts, two sums).
MEASURES = ["ysrequest", "yxrequest", "adrequest", "cybid", "cybidsuccees", "shows", "clicks", "dapcost", "dsppayment"]
COUNT_MEASURES = MEASURES[:7]

# Columns the measures read; a report scan needs only these and its keys.
FUNNEL_INPUTS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid", "winprice", "adpayment",
]


def _conditions(rules: str) -> tuple[list[Column], Column, Column]:
    rm, pn = F.col("requestmode"), F.col("processnode")
    effective = F.col("iseffective") == 1
    billable = effective & (F.col("isbilling") == 1)
    won = billable & (F.col("iswin") == 1)
    if rules == "standard":
        counts = [
            (rm == 1) & (pn >= 1),
            (rm == 1) & (pn >= 2),
            (rm == 1) & (pn == 3),
            billable & (F.col("isbid") == 1),
            won & (F.col("adorderid") != 0),
            (rm == 2) & effective,
            (rm == 3) & effective,
        ]
        return counts, won, won
    if rules == "exclusive":
        not_bid = F.col("isbid") != 1
        counts = [
            (rm == 1) & pn.isin(1, 2, 3),
            (rm == 1) & pn.isin(2, 3),
            (rm == 1) & (pn == 3),
            billable & (F.col("isbid") == 1),
            won & (F.col("adorderid") != 0) & not_bid,
            (rm == 2) & effective,
            (rm == 3) & effective,
        ]
        return counts, F.lit(False), won & not_bid
    raise ValueError(f"unknown funnel rules: {rules!r}")


def funnel_aggregates(rules: str = "standard", counts_as_double: bool = False) -> list[Column]:
    """Aggregate expressions for the nine measures, for ``groupBy().agg``."""
    counts, cost_cond, pay_cond = _conditions(rules)
    out = []
    for cond, name in zip(counts, COUNT_MEASURES):
        agg = F.count_if(F.coalesce(cond, F.lit(False)))
        out.append((agg.cast("double") if counts_as_double else agg).alias(name))
    out.append(
        F.sum(F.when(cost_cond, F.coalesce(F.col("winprice"), F.lit(0.0)) / 1000).otherwise(F.lit(0.0))).alias("dapcost")
    )
    out.append(
        F.sum(F.when(pay_cond, F.coalesce(F.col("adpayment"), F.lit(0.0)) / 1000).otherwise(F.lit(0.0))).alias(
            "dsppayment"
        )
    )
    return out
