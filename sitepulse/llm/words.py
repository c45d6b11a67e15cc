"""Words of whole texts as column expressions, evaluated by Spark without Python."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What parts words: space, tab, line ends, vertical tab, form feed.
GAP = r"[\x20\x09-\x0D]+"


def whole(text: str | Column) -> Column:
    """The text; null counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, GAP), "")


def hashes(found: Column) -> Column:
    """The 64-bit hash of each word."""
    return F.transform(found, lambda w: F.xxhash64(w))


def runs(hashed: Column, n: int) -> Column:
    """The 64-bit hash of each run of ``n`` words, from the words' hashes; empty with fewer words."""
    out = hashed
    for i in range(1, n):
        out = F.zip_with(out, F.slice(hashed, i + 1, 1 << 30), lambda a, b: F.xxhash64(a, b))
    return F.slice(out, 1, F.greatest(F.size(hashed) - (n - 1), F.lit(0)))


def literal_array(values: list[float]) -> Column:
    """A constant array of doubles, kept in the plan as one text that Spark folds once."""
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")
