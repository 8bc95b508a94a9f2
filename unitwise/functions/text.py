"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends by the cleaning steps: ASCII white space.
WHITESPACE = " \t\n\r\x0b\x0c"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Trim ASCII white space from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_string(c: str | Column) -> Column:
    """Trim white space from both ends; an empty result becomes null."""
    return F.nullif(F.btrim(_col(c), F.lit(WHITESPACE)), F.lit(""))


def course_key(dept: str | Column = "deptname", number: str | Column = "coursenumber") -> Column:
    """Department followed by course number, each trimmed; a missing part is skipped, both missing is null.

    Give it the columns as read: filters on the key repeat its expression, so it should stay short.
    """
    return F.nullif(F.concat_ws("", trim_ws(dept), trim_ws(number)), F.lit(""))


def normalize_key(c: str | Column) -> Column:
    """Trimmed and upper-cased join key (logins, names)."""
    return F.upper(clean_string(c))


def first_match(c: str | Column, pattern: str, group: int = 0) -> Column:
    """First match of a Java regex (or one of its groups); null when there is none."""
    return F.nullif(F.regexp_extract(_col(c), pattern, group), F.lit(""))


def contains_any(c: str | Column, texts: Iterable[str]) -> Column:
    """Whether any of the texts stands anywhere in the column, whatever the case; null for null."""
    lowered = F.lower(_col(c))
    return reduce(lambda a, b: a | b, [lowered.contains(t.lower()) for t in texts], lowered.isNull() & F.lit(None))


def flip_name(c: str | Column) -> Column:
    """'Last, First' becomes 'First Last' (split at the first ', '); other names pass unchanged."""
    col = _col(c)
    pos = F.instr(col, ", ")
    return F.when(
        pos > 0,
        F.concat(F.substring(col, pos + 2, 1 << 30), F.lit(" "), F.substring(col, 1, pos - 1)),
    ).otherwise(col)
