"""Counters that highlights forms store as text.

A form stores whole numbers as text.  Missing values arrive as SQL NULL, the
word ``'null'`` or a blank; some numbers carry surrounding spaces.  Anything
else that is not a whole number raises under ANSI casting instead of being
silently zeroed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The word some forms store instead of a number.
NULL_WORD = "null"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_marker(c: str | Column) -> Column:
    """True for SQL NULL or the word ``'null'`` (a blank is not a marker)."""
    t = F.trim(_col(c))
    return t.isNull() | (t == F.lit(NULL_WORD))


def clean_int(c: str | Column) -> Column:
    """NULL, ``'null'`` or blank give 0; otherwise the trimmed whole number, as BIGINT."""
    t = F.trim(_col(c))
    return F.when(t.isNull() | (t == F.lit(NULL_WORD)) | (t == F.lit("")), F.lit(0).cast("bigint")).otherwise(
        t.cast("bigint")
    )


def pair_sum_strict(a: str | Column, b: str | Column) -> Column:
    """``a + b`` of cleaned counters, but 0 when either side is NULL or ``'null'``.

    A blank side counts as 0 and keeps its partner.  Daily scorecards use this.
    """
    return F.when(is_null_marker(a) | is_null_marker(b), F.lit(0).cast("bigint")).otherwise(
        clean_int(a) + clean_int(b)
    )


def pair_sum_lenient(a: str | Column, b: str | Column) -> Column:
    """``a + b`` with each side cleaned on its own.  Period scorecards use this."""
    return clean_int(a) + clean_int(b)
