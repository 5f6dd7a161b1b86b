"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, label: str, id_column: str, bound: int) -> tuple[DataFrame, dict]:
    """About ``bound`` rows of each label (all, where there are fewer), and the count of all rows by label.

    Rows are chosen by a hash of their id, so reruns agree. Only counts, one for each label, reach the driver.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows, counts
    # Hashes run from -2**63 to 2**63 - 1; the share is a part of that whole range, so it is never 0.
    last = {value: (min(bound, n) << 64) // n - (1 << 63) - 1 for value, n in counts.items()}
    limit = F.create_map(*[x for value, most in last.items() for x in (F.lit(value), F.lit(most).cast("long"))])
    return rows.where(F.xxhash64(F.lit("sample"), F.col(id_column)) <= limit[F.col(label)]), counts
