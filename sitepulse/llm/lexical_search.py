"""Search documents by their words: the best matches of each query, ranked exactly.

A term is a run of letters, digits and other non-ASCII characters.  It weighs more the fewer
documents hold it, and adds more the more often a document holds it, less so in long ones:

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    impact = weight * (10^9 * tf div (1000 * tf + 20 * m)),  m = 50 + 50 * n * N div L

with N documents that have terms, L terms in all, df documents that hold the term, n terms in the
document and tf of them this one.  A document's score is the sum of the impacts of the query's
terms, each once.

Each document's impacts are folded into a sketch: terms are hashed to ``WIDTH`` places, and each place
holds the greatest impact hashed to it.  The sum of the places of a query's terms bounds its score from
above, for all queries of a block at once.  Documents are then scored exactly by descending bound,
until the next bound is below the last score that still counts.  Terms of no query are left out
of the fold, since they add to no score.

Queries are taken in blocks of bounded size, each sent to every task; the corpus stays where it is.
Null texts have no terms.  Rows that share a query's id are one query; repeated documents are ranked like others, in
no fixed order among equal ids.  Documents without an id count towards
N, L and df but are not ranked.  Queries without a match are absent.  Other columns of the input are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.folded import NOT_ALPHANUMERIC, Splitter, as_bytes, slices

WIDTH = 512
#: Terms and queries in a block, at most (one query may exceed the first).
BLOCK_TERMS, BLOCK_QUERIES = 100_000, 1_000


class Block:
    """Queries and the numbers of their terms."""

    def __init__(self) -> None:
        self.queries: dict[int | None, list[int]] = {}
        self.numbers: dict[bytes, int] = {}

    def add(self, query: int | None, terms: list[bytes]) -> None:
        self.queries[query] = sorted({self.numbers.setdefault(t, len(self.numbers)) for t in terms})

    def full(self) -> bool:
        return len(self.numbers) >= BLOCK_TERMS or len(self.queries) >= BLOCK_QUERIES

    def occurrences(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For some texts at a time: the first one's place, their numbers of terms, and for each text
        and query term in it the text, the term and how often it occurs."""
        split = Splitter(NOT_ALPHANUMERIC)
        for first, texts in slices(batch):
            terms = [split(t) for t in texts]
            sizes = np.array([len(t) for t in terms], np.int64)
            numbers = np.fromiter(map(self.numbers.get, chain.from_iterable(terms), repeat(-1)), np.int64, sizes.sum())
            rows = np.repeat(np.arange(len(texts)), sizes)[numbers >= 0]
            both, tf = np.unique(rows * len(self.numbers) + numbers[numbers >= 0], return_counts=True)
            yield first, sizes, *np.divmod(both, max(1, len(self.numbers))), tf.astype(np.int64)


def blocks(queries: DataFrame, key: str, text: str) -> Iterator[Block]:
    """All queries that have terms, a bounded number at a time."""
    split, block = Splitter(NOT_ALPHANUMERIC), Block()
    texts = queries.groupBy(F.col(key).alias("key")).agg(F.concat_ws("\n", F.collect_list(text)).cast("binary").alias("text"))
    for row in texts.toLocalIterator():
        if terms := split(bytes(row["text"])):
            block.add(row["key"], terms)
            if block.full():
                yield block
                block = Block()
    if block.queries:
        yield block


def statistics(docs: DataFrame, block: Block) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms in all, and documents that hold each query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, some, total = np.zeros(len(block.numbers), np.int64), 0, 0
        for batch in batches:
            for _, sizes, _, terms, _ in block.occurrences(batch):
                some, total = some + np.count_nonzero(sizes), total + sizes.sum()
                holding += np.bincount(terms, minlength=len(holding))
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": np.concatenate([held, [-1, -2]]), "n": np.concatenate([holding[held], [some, total]])})

    sums = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r["term"]: r["n"] for r in sums.collect()}  # at most one row per query term
    return found.get(-1, 0), found.get(-2, 0), np.array([found.get(t, 0) for t in range(len(block.numbers))], np.int64)


class Best:
    """The best documents of one query so far: score descending, then key ascending."""

    def __init__(self, k: int):
        self.k, self.scores, self.keys = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """A document must reach this score to count."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        scores, keys = np.concatenate([self.scores, scores]), np.concatenate([self.keys, keys])
        order = np.lexsort((keys, -scores))[: self.k]
        order = order[scores[order] > 0]
        self.scores, self.keys = scores[order], keys[order]


def best_of_block(docs: DataFrame, block: Block, k: int) -> DataFrame:
    some, total, holding = statistics(docs, block)
    weights = np.array([math.floor(1000 * math.log((2 * some + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    places = np.array([crc32(t) % WIDTH for t in block.numbers], np.int64)
    ids, queries = list(block.queries), [np.array(t) for t in block.queries.values()]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        lookups = np.zeros((WIDTH, len(queries)))
        for q, terms in enumerate(queries):
            np.add.at(lookups[:, q], places[terms], 1)
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            for first, sizes, rows, terms, tf in block.occurrences(batch):
                m = 50 + 50 * sizes * some // max(1, total)
                impacts = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * m[rows]))
                sketch = np.zeros((len(sizes), WIDTH))
                np.maximum.at(sketch, (rows, places[terms]), impacts)
                bounds = sketch @ lookups
                begins = np.searchsorted(rows, np.arange(len(sizes) + 1))

                def exact(doc: int, query: np.ndarray) -> int:
                    held = slice(begins[doc], begins[doc + 1])
                    at = np.searchsorted(query, terms[held])
                    return int(impacts[held][query[np.minimum(at, len(query) - 1)] == terms[held]].sum())

                for q, query in enumerate(queries):
                    likely = np.flatnonzero(bounds[:, q] >= best[q].least())
                    likely = likely[np.argsort(-bounds[likely, q])]
                    for at in range(0, len(likely), k):
                        some_docs = likely[at : at + k]
                        if bounds[some_docs[0], q] < best[q].least():
                            break
                        best[q].add(np.array([exact(d, query) for d in some_docs.tolist()], np.int64), keys[first + some_docs])
        for query_id, b in zip(ids, best):
            yield pa.RecordBatch.from_pydict({"query": pa.array([query_id] * len(b.keys), pa.int64()), "key": b.keys, "score": b.scores})

    return docs.where("key IS NOT NULL").mapInArrow(rank, "query long, key long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", query_key: str = "item_id", text: str = "text") -> DataFrame:
    """``query``, ``rank`` (from 1), ``key`` and ``score`` of each query's ``k`` best documents; equal scores by key."""
    docs = docs.select(F.col(key).cast("long").alias("key"), as_bytes(text).alias("text"))
    found = [best_of_block(docs, block, k) for block in blocks(queries, query_key, text)]
    if not found:
        return docs.sparkSession.createDataFrame([], "query long, rank int, key long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query", "rank", "key", "score")
