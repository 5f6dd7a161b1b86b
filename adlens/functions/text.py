"""String predicates and helpers shared by the jobs.

Two emptiness tests are in use and must stay apart:

- *empty*: NULL or exactly ``''``;
- *blank*: NULL or whitespace only, where whitespace is Java's notion
  (space, tab, line breaks, Unicode space separators except the no-break
  spaces). ``trim`` would miss tabs and the ideographic space U+3000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options for reading JSON by the standard: no single quotes, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
WHITESPACE_ONLY = r"\A\p{javaWhitespace}*\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL or only whitespace; never NULL itself."""
    c = col(c)
    return c.isNull() | c.rlike(WHITESPACE_ONLY)


def is_empty(c: str | Column) -> Column:
    """NULL or exactly ''; never NULL itself."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def utf16_length(c: str | Column) -> Column:
    """Length in UTF-16 code units, so an emoji counts 2."""
    return F.shiftright(F.octet_length(F.encode(col(c), "UTF-16BE")), 1)


def split_keep_trailing(c: str | Column, delimiter_regex: str) -> Column:
    """Split on a regex keeping trailing empty items ("a,," gives 3 items)."""
    return F.split(col(c), delimiter_regex, -1)


def split_drop_trailing(c: str | Column, delimiter: str) -> Column:
    """Split on a literal one-character delimiter, dropping trailing empty
    items; a text made only of delimiters gives an empty array."""
    escaped = "\\" + delimiter
    stripped = F.regexp_replace(col(c), escaped + "+$", "")
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, escaped, -1)
    )


def trim_whitespace(c: str | Column) -> Column:
    """Strip surrounding ASCII whitespace (space, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")
