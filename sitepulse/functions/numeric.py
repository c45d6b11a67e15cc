"""Null handling, integer means and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_zero(c: str | Column) -> Column:
    return F.nullif(_col(c), F.lit(0))


def int_div(a: str | Column, b: str | Column) -> Column:
    """Integer division truncating toward zero (-7 div 2 is -3), as BIGINT.

    NULL when ``b`` is 0 or NULL, so an empty group never raises under ANSI mode.
    """
    return F.call_function("div", _col(a).cast("bigint"), null_if_zero(_col(b)).cast("bigint"))


def percent(num: str | Column, den: str | Column, scale: int = 0) -> Column:
    """``100 * num / den`` rounded half up to ``scale`` places, as DECIMAL(10, scale).

    Exact decimal arithmetic; NULL when ``den`` is 0 or NULL; may exceed 100.
    """
    n = _col(num).cast(T.DecimalType(20, 0))
    d = null_if_zero(den).cast(T.DecimalType(20, 0))
    return F.round(F.lit(100).cast(T.DecimalType(3, 0)) * n / d, scale).cast(T.DecimalType(10, scale))
