"""Remove passages that documents share, word for word.

A window is a fixed number of consecutive words.  Every word is removed that lies in a window
whose words also begin anywhere else, in the same document or another.

Most windows occur once, and a count-min sketch finds most of them cheaply.  Each window is
represented by its anchor, the one of its 16-word runs with the smallest hash; equal windows
have equal anchors, and about one word in ten begins one.  Each task counts its anchors in
a sketch, the sketches are added up slice by slice, and one bit per cell tells whether it
counted two or more.  Cells only overestimate, so no repeated window is lost.  A second pass
groups exactly, by 96-bit hashes, the windows whose anchor's cell is set.

The sketch has about ten cells per anchor or more and 2**30 at most, so the bits that are broadcast
never exceed 128 MB; on larger inputs more windows pass to the exact grouping and the result is
the same.

Null texts have no words.  Repeated rows are occurrences like any other.  All columns of the
input are kept; ``n_words``, ``n_removed`` and ``kept_text`` replace columns of these names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from xxhash import xxh64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from sitepulse.llm.chunks import by_size
from sitepulse.llm.words import whole

ANCHOR = 16
#: Two odd factors of rolling hashes.
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD95)
PLACE = np.uint64((1 << 24) - 1)


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def rolling(hashes: np.ndarray, n: int, factor: int) -> np.ndarray:
    """A hash of each run of ``n`` word hashes: the sum of hash * factor**offset, modulo 2**64."""

    def powers(f: int) -> np.ndarray:
        out = np.full(len(hashes), f, np.uint64)
        out[:1] = 1
        return np.cumprod(out, dtype=np.uint64)

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(factor), dtype=np.uint64)])
    count = max(0, len(hashes) - n + 1)
    return scrambled((sums[n : n + count] - sums[:count]) * powers(pow(factor, -1, 1 << 64))[:count])


class Windows:
    """The windows of some texts: where each begins, and its anchor."""

    def __init__(self, texts: list[str], size: int):
        words = [t.encode().split() for t in texts]
        self.counts = np.array([len(w) for w in words], np.int64)
        self.firsts = np.cumsum(self.counts) - self.counts
        self.hashes = np.fromiter(map(xxh64_intdigest, chain.from_iterable(words)), np.uint64, int(self.counts.sum()))
        self.size = size
        per_text = np.maximum(self.counts - size + 1, 0)
        self.text = np.repeat(np.arange(len(texts)), per_text)
        self.offset = np.arange(len(self.text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        self.starts = self.firsts[self.text] + self.offset
        runs = rolling(self.hashes, ANCHOR, FACTORS[0])
        # The smallest run of each window, the leftmost among equals, by doubling the width looked at.
        least = (runs & ~PLACE) | (np.arange(len(runs), dtype=np.uint64) & PLACE)
        width, span = 1, size - ANCHOR + 1
        while width * 2 <= span:
            least = np.minimum(least[:-width], least[width:]) if len(least) > width else least[:0]
            width *= 2
        if len(self.starts):
            smallest = np.minimum(least[self.starts], least[self.starts + span - width])
            # Only the low bits of the place are in the hash; the rest follows from the window's start.
            base = self.starts.astype(np.uint64)
            self.places = (base + ((smallest - base) & PLACE)).astype(np.int64)
            self.anchors = scrambled(runs[self.places])
        else:
            self.places, self.anchors = np.zeros(0, np.int64), np.zeros(0, np.uint64)


def repeated_cells(texts: DataFrame, size: int, bits: int) -> np.ndarray:
    """One bit for each cell of the sketch, set if it counted two anchors or more."""
    low = min(16, bits)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = []
        for batch in batches:
            found = batch.column("text").to_pylist()
            for part in by_size(found):
                w = Windows(found[part], size)
                _, first = np.unique(w.places, return_index=True)
                cells.append((w.anchors[first] >> np.uint64(64 - bits)).astype(np.uint32))
        cells, counts = np.unique(np.concatenate(cells) if cells else np.zeros(0, np.uint32), return_counts=True)
        slices, first = np.unique(cells >> low, return_index=True)
        inner = (cells & ((1 << low) - 1)).astype("<u2")
        ends = [*first[1:].tolist(), len(cells)]
        rows = [(int(s), inner[a:b].tobytes(), inner[a:b][counts[a:b] > 1].tobytes()) for s, a, b in zip(slices, first.tolist(), ends)]
        for i in range(0, len(rows), 5_000):
            part, seen, often = zip(*rows[i : i + 5_000])
            yield pa.RecordBatch.from_pydict({"slice": pa.array(part, pa.int32()), "seen": pa.array(seen, pa.binary()), "often": pa.array(often, pa.binary())})

    def merge(sketches: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(1 << low, np.int32)
        for column in ("seen", "often"):
            counts += np.bincount(np.frombuffer(b"".join(sketches[column]), "<u2"), minlength=1 << low).astype(np.int32)
        return pd.DataFrame({"slice": [sketches["slice"].iloc[0]], "bits": [np.packbits(counts > 1).tobytes()]})

    merged = texts.select("text").mapInArrow(sketch, "slice int, seen binary, often binary").groupBy("slice").applyInPandas(merge, "slice int, bits binary")
    out = np.zeros(((1 << bits) >> low, (1 << low) // 8), np.uint8)
    for row in merged.toLocalIterator():
        out[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


#: Windows that a task compares among themselves before it passes them on.
HELD = 4_000_000


def repeated_places(texts: DataFrame, size: int, bits: int) -> DataFrame:
    """Where repeated windows begin: a text's hash ``id`` and ``start``; a place may be listed twice.

    Each place estimated to be repeated is found once, with the window's hashes ``h`` and ``g``
    and ``n``, which is 2 if its task met the window elsewhere too and else 1.  A window is repeated
    if its rows' ``n`` exceed 1 in total, however texts are dealt to tasks.  Of the places that a
    task itself found repeated, one has the window's hashes and tells the other tasks; the rest
    are grouped by text, so that a very common window is no large group.
    """
    cells = texts.sparkSession.sparkContext.broadcast(repeated_cells(texts, size, bits))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        known, held = cells.value, []
        for batch in batches:
            found, ids = batch.column("text").to_pylist(), batch.column("id").to_numpy()
            for part in by_size(found):
                w = Windows(found[part], size)
                cell = (w.anchors >> np.uint64(64 - bits)).astype(np.int64)
                hit = np.flatnonzero((known[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1)
                h, g = (rolling(w.hashes, size, f)[w.starts[hit]] for f in FACTORS)
                held.append((h.view(np.int64), (g >> np.uint64(32)).astype(np.uint32).view(np.int32), ids[part][w.text[hit]], w.offset[hit].astype(np.int32)))
            if sum(len(x[0]) for x in held) >= HELD:
                yield [np.concatenate(x) for x in zip(*held)]
                held = []
        if held:
            yield [np.concatenate(x) for x in zip(*held)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for h, g, ids, starts in windows(batches):
            order = np.lexsort((g, h))
            h, g, ids, starts = h[order], g[order], ids[order], starts[order]
            new = np.concatenate([[True], (h[1:] != h[:-1]) | (g[1:] != g[:-1])])[: len(h)]
            first = np.flatnonzero(new)
            n = np.minimum(np.diff(np.append(first, len(h))), 2).astype(np.int32)
            yield from rows(h[first], g[first], n, ids[first], starts[first])
            ids, starts = ids[~new], starts[~new]
            order = np.lexsort((starts, ids))
            ids, starts = ids[order], starts[order]
            new = np.concatenate([[True], (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1])])[: len(ids)]
            ids, starts = ids[new], starts[new]
            yield from rows(ids ^ (starts >> 6), np.zeros(len(ids), np.int32), np.full(len(ids), 2, np.int32), ids, starts)

    def rows(*columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(columns[0]), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(x[i : i + 100_000]) for x in columns], names=["h", "g", "n", "id", "start"])

    found = texts.select("id", "text").mapInArrow(find, "h bigint, g int, n int, id bigint, start int")
    total = F.sum("n").over(Window.partitionBy("h", "g"))
    return found.withColumn("total", total).where("total > 1").select("id", "start")


def packed(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``text`` compressed: whole texts take most of the room in a shuffle."""
    schema = StructType([StructField(f.name, BinaryType() if f.name == text else f.dataType) for f in docs.schema])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = ZstdCompressor().compress
        for batch in batches:
            small = [compress(t.as_py().encode()) if t.is_valid else None for t in batch.column(text)]
            yield batch.set_column(batch.schema.get_field_index(text), text, pa.array(small, pa.binary()))

    return docs.mapInArrow(pack, schema)


def remove(docs: DataFrame, size: int = 35, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed``, and ``kept_text``: the words left, with single spaces."""
    if size < ANCHOR:
        raise ValueError(f"windows need at least {ANCHOR} words")
    texts = docs.select(whole(text).alias("text")).withColumn("id", F.xxhash64("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(30, max(16, math.ceil(math.log2(chars / 6 + 1))))
    places = repeated_places(texts, size, bits)
    starts = places.groupBy(F.col("id").alias("__id")).agg(F.collect_set("start").alias("__starts"))

    results = ["n_words", "n_removed", "kept_text"]
    kept = docs.drop(*(c for c in results if c != text)).withColumn("__id", F.xxhash64(whole(text)))
    joined = packed(kept, text).join(starts, "__id", "left").drop("__id")
    plain = [f for f in docs.schema if f.name not in results]
    schema = StructType([*plain, StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = ZstdDecompressor().decompress
        for batch in batches:
            counts, removed, left = [], [], []
            bodies = [decompress(t.as_py()) if t.is_valid else None for t in batch.column(text)]
            for body, begins in zip(bodies, batch.column("__starts")):
                words = (body or b"").split()
                counts.append(len(words))
                if begins.is_valid:
                    at = begins.values.to_numpy()
                    edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + size, minlength=len(words) + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()]
                removed.append(counts[-1] - len(words))
                left.append(b" ".join(words).decode())
            columns = dict(zip(batch.schema.names, batch.columns)) | {text: pa.array(bodies, pa.binary()).cast(pa.string())}
            found = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string())]
            yield pa.RecordBatch.from_arrays([*(columns[f.name] for f in plain), *found], names=[*(f.name for f in plain), *results])

    return joined.mapInArrow(cut, schema)
