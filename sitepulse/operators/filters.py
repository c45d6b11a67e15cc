"""Row filters.  All are plain Column predicates, so Catalyst pushes them into the scan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active_sites(site: DataFrame, active_status: str = "ACTIVE") -> DataFrame:
    """Sites whose status is exactly ``active_status`` (case and spaces count)."""
    return site.where(F.col("sistatus") == F.lit(active_status))


def exclude_categories(df: DataFrame, names: Iterable[str], col: str = "dsrparamsname") -> DataFrame:
    """``NOT IN`` on the category, which also drops rows without a category."""
    names = list(names)
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.isin(names)) if names else df.where(c.isNotNull())


def gate(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose measure is 0 or NULL; negative values stay."""
    return df.where(F.col(col) != F.lit(0))
