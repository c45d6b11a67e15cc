"""Words of whole texts as UTF-8 bytes, for operators whose tasks count words themselves."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sitepulse.llm.words import whole


class Splitter:
    """Splits a text at given ASCII characters and at white space; of what is left, only A-Z are lower-cased."""

    def __init__(self, gaps: bytes = b""):
        upper = bytes(range(65, 91))
        self.table = bytes.maketrans(upper + gaps, upper.lower() + b" " * len(gaps))

    def __call__(self, text: bytes) -> list[bytes]:
        return text.translate(self.table).split()


NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
NOT_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())


def as_bytes(text: str) -> Column:
    """The text's UTF-8 bytes; null counts as empty."""
    return whole(text).cast("binary")


def slices(batch: pa.RecordBatch | pa.Table, column: str = "text", size: int = 4_000_000) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a batch, about ``size`` bytes at a time (at least one text), with the first one's place."""
    first, some, total = 0, [], 0
    for i, value in enumerate(batch.column(column)):
        some.append(value.as_py())
        total += len(some[-1])
        if total >= size:
            yield first, some
            first, some, total = i + 1, [], 0
    if some:
        yield first, some
