"""Replayed copies and one-row-per-key selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, id_col: str, within: Sequence[str] = ()) -> DataFrame:
    """Keep one row per entry id.

    Replayed entries are exact copies that share their id, so removing whole
    duplicate rows (the id among the columns) keeps one row per id.  Grouping
    on the whole row needs no aggregate buffers, so Spark uses a hash
    aggregate (with a map-side partial) even when text columns ride along, and
    the shuffle is hashed on the near-unique id with the rest, so it spreads
    evenly when one site holds a large share of the rows.  Apply row filters
    and column pruning first so only kept columns of kept rows are shuffled.

    ``within`` names columns that later sums are grouped on.  The rows are then
    shuffled on these alone, and the sums need no shuffle of their own.  Name
    only columns whose groups stay small, such as a site's entries of one day.
    """
    if id_col not in df.columns:
        raise ValueError(f"copy removal needs the entry id {id_col!r} among the columns")
    return (df.repartition(*within) if within else df).dropDuplicates()


def last_per_key(df: DataFrame, key: Sequence[str], order: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value, else the greatest value tuple.

    Pre-aggregates map-side (``max_by`` / ``max`` over a struct), so a hot key
    never gathers its raw rows in one task.
    """
    rest = [c for c in df.columns if c not in key]
    if not rest:
        return df.dropDuplicates(list(key))
    packed = F.struct(*rest)
    pick = F.max_by(packed, F.col(order)) if order else F.max(packed)
    return df.groupBy(*key).agg(pick.alias("_row")).select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(
        *df.columns
    )
