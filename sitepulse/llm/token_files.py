"""Token ids of documents in raw binary files, with a minimal perfect hash index for keyed access.

A folder holds

* ``ids/``: one file per shard: the ids of its documents, one after another, as
  little-endian unsigned integers of 16 bits (32 if the vocabulary needs them), in
  ascending order of the document keys over all shards.  A training job can map them as they are.
* ``records/``: Parquet, one row per document: its shard, file, offset and length.
* ``index/``: Parquet, one row per bucket of keys: a minimal perfect hash function over
  the bucket's keys and, at each key's slot, a fingerprint and the place of its ids.

A key is found in constant time: its bucket, a few bit tests, one slot.  The stored
fingerprint rejects keys that were never written.

Files are written by the tasks themselves, each attempt under a new name, and only files
named in ``records`` count, so lost executors and repeated attempts do no harm.  The folder
must be reachable by Spark and by ``pyarrow.fs``.

Null texts count as empty; an empty document has just its end id.  Documents without a key
are left out, since nothing could ask for them.  Documents with an equal key are all kept,
side by side, and a lookup returns each.  Other columns of the input are ignored.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.chunks import ChunkIds, by_size, plain_chunks

RECORD = "key bigint, shard int, file string, position bigint, n_tokens int"
#: White space right before another character always begins a new unit of byte-level BPE.
#: (Python counts four control characters as white space that the tokenizer does not.)
CUT = re.compile(r"(?=[^\S\x1C-\x1F][\S\x1C-\x1F])")
#: Byte-level vocabularies write each byte as a character: printable ones of Latin-1 as themselves, the rest from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTES = dict(zip(range(256), [b if b in PRINTABLE else 256 + sum(x not in PRINTABLE for x in range(b)) for b in range(256)]))


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path, and the path within it."""
    path = re.sub("^s3[an]:", "s3:", path)
    if ":" not in path.split("/")[0]:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub("^file:/(?=[^/])", "file:///", path))


@lru_cache(maxsize=2)
def encoder(path: str) -> tuple[ChunkIds, list[str], np.dtype]:
    """The tokenizer's remembered chunks, its special strings, and the type that holds its ids."""
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_file(path)
    units = tokenizer.pre_tokenizer
    if not isinstance(units, ByteLevel) or tokenizer.normalizer is not None:
        raise ValueError(f"{path}: only byte-level vocabularies without a normalizer are supported")
    plain = units.use_regex and not units.add_prefix_space

    model = tokenizer.model

    def unit(text: str) -> list[int]:
        return [t.id for t in model.tokenize(text.encode().decode("latin-1").translate(BYTES))]

    def encode(chunks: list[str]) -> list[list[int]]:
        out: list = []
        for chunk in chunks:
            # Letters, then only punctuation, are two units and need no search for more.
            head = chunk.rstrip(punctuation)
            word = head[1:] if head[:1] in (" ", "\n") else head
            if plain and word.isalpha():
                first = unit("\n") + unit(word) if head[0] == "\n" else unit(head)
                out.append(first + unit(chunk[len(head) :]) if len(head) < len(chunk) else first)
            else:
                out.append(None)
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, e in zip(rest, tokenizer.encode_batch_fast([chunks[i] for i in rest], add_special_tokens=False)):
            out[i] = e.ids
        return out

    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    wide = tokenizer.get_vocab_size() > 1 << 16
    return ChunkIds(encode), special, np.dtype("<u4" if wide else "<u2")


def units_of(text: str, special: list[str]) -> list[str]:
    """The text cut into chunks that can be encoded alone; whole if it holds a special string."""
    return [text] if any(s in text for s in special) else plain_chunks(text) or CUT.split(text)


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", keys_per_bucket: int = 50_000) -> TokenFiles:
    """Encode every text, append ``end_id`` to each, and write ids, records and index to ``folder``."""
    spark = docs.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, special, kind = encoder(tokenizer)
        shard = TaskContext.get().partitionId()
        file = f"{shard:07d}-{uuid.uuid4().hex}.bin"
        store, base = filesystem(f"{folder}/ids")
        out, position = None, 0
        for batch in batches:
            if out is None:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(f"{base}/{file}")
            texts = batch.column(1).to_pylist()
            for part in by_size(texts):
                ids, ends = known.texts([units_of(t, special) for t in texts[part]])
                ids = np.insert(ids, ends[1:], end_id).astype(kind)
                sizes = np.diff(ends) + 1
                out.write(ids.tobytes())
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], pa.array([shard] * n, pa.int32()), pa.array([file] * n), pa.array(position + np.cumsum(sizes) - sizes), pa.array(sizes, pa.int32())],
                    names=["key", "shard", "file", "position", "n_tokens"],
                )
                position += len(ids)
        if out is not None:
            out.close()

    keyed = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = keyed.where("key is not null").repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(encode, RECORD).write.parquet(f"{folder}/records")

    records = spark.read.schema(RECORD).parquet(f"{folder}/records")
    buckets = max(1, -(-records.count() // keys_per_bucket))
    bucketed = records.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int"))
    bucketed.groupBy("bucket").applyInPandas(index_bucket, INDEX).write.parquet(f"{folder}/index")
    wide = encoder(tokenizer)[2].itemsize
    return TokenFiles(spark, folder, buckets, wide)


# --- the index -------------------------------------------------------------------------

INDEX = "bucket int, sizes array<int>, bits binary, prints binary, copies binary, shards binary, positions binary, lengths binary"


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A one-to-one scrambling of 64-bit keys, another for each seed."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1_000) >> np.uint64(32)).astype("<u4")


def perfect_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Levels of bits: a key owns the first level's bit that no other key left there falls on."""
    sizes, levels, left = [], [], keys
    while len(left):
        size = len(left) * 3 // 2 + 8
        at = (mixed(left, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        left = left[~alone[at]]
    return sizes, np.concatenate(levels) if levels else np.zeros(0, bool)


def slots_of(keys: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each key: the set bits before its own; -1 where no level has its bit."""
    rank, found, base = np.cumsum(bits) - 1, np.full(len(keys), -1), 0
    left = np.arange(len(keys))
    for level, size in enumerate(sizes):
        at = base + (mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
        hit = bits[at]
        found[left[hit]] = rank[at[hit]]
        left, base = left[~hit], base + size
    return found


def index_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["key", "position"])
    keys, first, copies = np.unique(rows["key"].to_numpy(), return_index=True, return_counts=True)
    sizes, bits = perfect_hash(keys)
    order = np.argsort(slots_of(keys, sizes, bits))
    head = rows.iloc[first[order]]
    lengths = rows["n_tokens"].to_numpy("<u4")
    in_order = np.concatenate([lengths[f : f + c] for f, c in zip(first[order], copies[order])])
    packed = [np.packbits(bits), fingerprints(keys[order]), copies[order].astype("<u4"), head["shard"].to_numpy("<i4"), head["position"].to_numpy("<i8"), in_order]
    return pd.DataFrame([[rows["bucket"].iloc[0], sizes, *(x.tobytes() for x in packed)]], columns=[c.split()[0] for c in INDEX.split(", ")])


def find_in_bucket(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    if asked.empty or index.empty:
        return pd.DataFrame({"key": [], "shard": [], "position": [], "n_tokens": []}).astype("int64")
    row = index.iloc[0]
    sizes = list(row["sizes"])
    bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(sizes)).astype(bool)
    prints, copies, lengths = (np.frombuffer(row[c], "<u4") for c in ("prints", "copies", "lengths"))
    keys = np.unique(asked["key"].to_numpy())
    slots = slots_of(keys, sizes, bits)
    known = (slots >= 0) & (prints[slots] == fingerprints(keys))
    keys, slots = keys[known], slots[known]
    begins = np.cumsum(copies, dtype=np.int64) - copies
    out = pd.DataFrame({"key": keys, "shard": np.frombuffer(row["shards"], "<i4")[slots], "position": np.frombuffer(row["positions"], "<i8")[slots]})
    out["n_tokens"] = [lengths[b : b + c].astype("int64") for b, c in zip(begins[slots], copies[slots])]
    out = out.explode("n_tokens").astype("int64")
    out["position"] += out.groupby("key")["n_tokens"].cumsum() - out["n_tokens"]
    return out


# --- reading ---------------------------------------------------------------------------


@dataclass
class TokenFiles:
    spark: SparkSession
    folder: str
    buckets: int
    id_bytes: int

    def shards(self) -> DataFrame:
        """One row per shard: its file and how many ids all shards before it hold."""
        totals = self.spark.read.parquet(f"{self.folder}/records").groupBy("shard", "file").agg(F.sum("n_tokens").alias("n")).orderBy("shard", "file").toPandas()
        totals["before"] = totals["n"].cumsum() - totals["n"]
        return self.spark.createDataFrame([(int(s), f, int(b)) for s, f, b in totals[["shard", "file", "before"]].itertuples(index=False)], "shard int, file string, before bigint")

    def find(self, keys: DataFrame, key: str = "doc_id") -> DataFrame:
        """Where the documents with these keys lie: key, shard, position (in ids), n_tokens."""
        asked = keys.select(F.col(key).cast("long").alias("key")).where("key is not null").withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(self.buckets)).cast("int"))
        index = self.spark.read.parquet(f"{self.folder}/index")
        return asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(find_in_bucket, "key bigint, shard int, position bigint, n_tokens int")

    def read(self, keys: DataFrame, key: str = "doc_id") -> DataFrame:
        """The stored documents with these keys: key, start (ids before it in all files), n_tokens,
        ids (binary, little-endian unsigned 32-bit integers)."""
        folder, kind = self.folder, np.dtype(f"<u{self.id_bytes}")

        def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, base = filesystem(f"{folder}/ids")
            name, file = None, None
            for batch in batches:
                rows = batch.to_pandas()
                ends = (rows["position"] + rows["n_tokens"]).to_numpy()
                # Neighbours in a file are read together, up to about four million ids at once.
                apart = (rows["position"].to_numpy()[1:] != ends[:-1]) | (rows["file"].to_numpy()[1:] != rows["file"].to_numpy()[:-1])
                run = np.concatenate([[0], np.cumsum(apart)])
                for _, part in rows.groupby([run, rows["n_tokens"].cumsum() // 4_000_000], sort=False):
                    if part["file"].iloc[0] != name:
                        if file is not None:
                            file.close()
                        name = part["file"].iloc[0]
                        file = store.open_input_file(f"{base}/{name}")
                    first = int(part["position"].iloc[0])
                    raw = file.read_at(int(part["n_tokens"].sum()) * kind.itemsize, first * kind.itemsize)
                    ids = np.frombuffer(raw, kind).astype("<u4")
                    at = part["position"].to_numpy() - first
                    payload = [ids[a : a + n].tobytes() for a, n in zip(at, part["n_tokens"])]
                    yield pa.RecordBatch.from_pydict({"key": pa.array(part["key"]), "start": pa.array(part["before"] + part["position"]), "n_tokens": pa.array(part["n_tokens"].astype("int64")), "ids": pa.array(payload, pa.binary())})
            if file is not None:
                file.close()

        # One row per shard, each of many megabytes: small enough to broadcast.
        placed = self.find(keys, key).join(F.broadcast(self.shards()), "shard")
        ordered = placed.repartitionByRange("shard", "position").sortWithinPartitions("shard", "position")
        return ordered.mapInArrow(load, "key bigint, start bigint, n_tokens bigint, ids binary")
