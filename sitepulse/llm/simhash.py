"""Near-duplicate documents by SimHash fingerprints.

A text is lower-cased (A-Z), cut into words and into runs of words, repeats included; a bit
of its 64-bit fingerprint is 1 if it is set in more than half of the runs' XXH64 hashes.
Texts with fewer words than a run are one run; texts without words, null ones included, have
fingerprint zero and are linked like any other.

Documents are linked if their fingerprints differ in few bits, and groups are what these
links connect.  Fingerprints are cut into pieces, two more than may differ, so that two
linked fingerprints agree in at least two pieces: they meet in a block named by that pair of
pieces, and their distance is then checked.  Equal fingerprints count once.

A block of many fingerprints would give a number of pairs that grows with its square.  There,
each fingerprint is instead listed under itself and every fingerprint that differs from it in
one bit; two that share such a neighbour are within the distance, and two
within the distance share one.  Linking each to the smallest of its list connects the same
groups with a number of rows in proportion to the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sitepulse.llm.groups import connected, staged
from sitepulse.llm.words import whole

#: In how many bits linked fingerprints may differ.
DISTANCE = 2
#: Blocks with more fingerprints than this are linked through neighbours.
CROWDED = 50


def fingerprint(text: str, run: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) > run:
        texts = map(b" ".join, zip(*(words[i:] for i in range(run))))
    else:
        texts = [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(t, 42) for t in texts), "<u8")
    half, bits = len(hashes) / 2, np.zeros(64, np.int64)  # in slices, for very long texts
    for i in range(0, len(hashes), 20_000):
        bits += np.unpackbits(hashes[i : i + 20_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits > half, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, run: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, a hash of the text (``body``) and the fingerprint (bigint, the same 64 bits) of each document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), run) for t in batch.column(2)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))], names=["key", "body", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(whole(text)).alias("body"), whole(text).alias("text"))
    return texts.mapInArrow(compute, f"key {kind}, body bigint, fingerprint bigint")


def links(distinct: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all fingerprints (column ``f``, distinct) within ``DISTANCE`` bits."""
    pieces = DISTANCE + 2
    edges = [64 * i // pieces for i in range(pieces + 1)]
    masks = [signed(sum(1 << b for i in pair for b in range(edges[i], edges[i + 1]))) for pair in combinations(range(pieces), 2)]
    blocks = F.array(*(F.struct(F.lit(n).alias("n"), F.col("f").bitwiseAND(F.lit(m)).alias("bits")) for n, m in enumerate(masks)))
    blocked = distinct.select("f", F.explode(blocks).alias("block"))
    sizes = blocked.groupBy("block").agg(F.count("*").alias("size")).where("size > 1")
    shared = staged(blocked.join(sizes, "block"), "blocks")

    usual = shared.where(F.col("size") <= CROWDED).select("block", "f")
    pairs = usual.select("block", F.col("f").alias("a")).join(usual.select("block", F.col("f").alias("b")), "block").where("a < b")
    close = pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE).select("a", "b")

    flips = F.array(F.lit(0).cast("long"), *(F.lit(signed(1 << b)) for b in range(64)))
    crowded = shared.where(F.col("size") > CROWDED).select("f").distinct()
    near = crowded.select("f", F.explode(flips).alias("flip")).select("f", F.col("f").bitwiseXOR(F.col("flip")).alias("near"))
    least = near.groupBy("near").agg(F.min("f").alias("a"), F.max("f").alias("z")).where("a < z").select("near", "a")
    return close.union(near.join(least, "near").where("a < f").select("a", F.col("f").alias("b"))).distinct()


def signed(bits: int) -> int:
    """The 64-bit signed integer with these bits."""
    return bits - (1 << 64) if bits >> 63 else bits


def rooted(first: DataFrame) -> DataFrame:
    """``first`` (fingerprints ``f``, distinct, and a column ``first``) with ``root``, the same for all of a group."""
    roots = connected(links(first.select("f")))
    return first.join(roots, F.col("f") == F.col("node"), "left").select("f", "first", F.coalesce("root", "f").alias("root"))


def groups(docs: DataFrame, run: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest key of its group.  Repeated rows stay; other columns are not returned."""
    found = staged(fingerprints(docs, run, key, text), "fingerprints")
    tied = rooted(found.groupBy(F.col("fingerprint").alias("f")).agg(F.min("key").alias("first")))
    named = tied.join(tied.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("f", "component_id")
    return found.join(named, F.col("fingerprint") == F.col("f")).select(F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_copies(docs: DataFrame, run: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest key, or without a key if none has one.

    Rows are told apart by key and text; of rows that repeat both, any one stays.
    """
    found = staged(fingerprints(docs, run, key, text), "fingerprints")
    rows = found.groupBy(F.col("fingerprint").alias("f"), "key", "body").agg(F.count("*").alias("n"))
    first = rows.groupBy("f").agg(F.min(F.struct(F.col("key").isNull().alias("keyless"), "key", "body", "n")).alias("first"))
    chosen = staged(rooted(first).groupBy("root").agg(F.min("first").alias("first")).select("first.*"), "chosen")
    marked = docs.withColumn("__body", F.xxhash64(whole(text)))

    def those(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("key").alias("__k"), F.col("body").alias("__b"))
        return marked.join(rows, F.col(key).eqNullSafe(F.col("__k")) & (F.col("__body") == F.col("__b")), "left_semi")

    kept, repeated = those(chosen.where("n = 1")), chosen.where("n > 1")
    if not repeated.isEmpty():
        kept = kept.union(those(repeated).dropDuplicates([key, "__body"]))
    return kept.select(*docs.columns)
