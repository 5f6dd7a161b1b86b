"""Lenient and strict number parsing as Column expressions.

Raw log fields are text. A field that is not a valid number becomes 0 for
ints and 0.0 for doubles, so ingest never yields NULL. Ints accept only an
optional sign and ASCII digits within 32-bit range (no padding, no
decimals); doubles accept what a Java-style double parser accepts
(surrounding spaces, exponents, a trailing ``d``/``f``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import col, trim_whitespace

STRICT_INT = r"\A[+-]?[0-9]+\z"
PLAIN_DOUBLE = r"\A *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?|NaN|Infinity) *\z"
DECIMAL_OR_SCIENTIFIC = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strict_int(c: str | Column) -> Column:
    """An optional sign and ASCII digits within 32-bit range, else NULL."""
    c = col(c)
    return F.when(c.rlike(STRICT_INT), c.try_cast("int"))


def lenient_int(c: str | Column) -> Column:
    """Ingest's int rule: the strict value, or 0."""
    return F.coalesce(strict_int(c), F.lit(0))


def plain_double(c: str | Column) -> Column:
    """Whether a text is, spaces around it aside, a decimal or scientific number with an optional final ``d``
    or ``f``, or ``NaN`` or ``Infinity`` in just these letters. ``any_double`` also reads other spellings."""
    return col(c).rlike(PLAIN_DOUBLE)


def any_double(c: str | Column) -> Column:
    """What a Java-style double parser accepts, else NULL."""
    return col(c).try_cast("double")


def lenient_double(c: str | Column) -> Column:
    """Ingest's double rule: the parsed value, or 0.0."""
    return F.coalesce(any_double(c), F.lit(0.0))


def decimal_number(c: str | Column) -> Column:
    """Trimmed decimal or scientific number as a double, else NULL."""
    t = trim_whitespace(c)
    return F.when(t.rlike(DECIMAL_OR_SCIENTIFIC), t.try_cast("double"))
