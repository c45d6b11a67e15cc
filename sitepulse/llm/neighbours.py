"""Approximate nearest neighbours by collision counting.

Every vector is projected on a set of random lines, and each projection is kept as a sorted
array.  A query looks at a window around its own place in each array; vectors met in enough of
the windows are verified by their true distance.  Widening the windows (virtual rehashing)
raises the radius within which neighbours are found, until the k-th best distance lies
within it.

Vectors are indexed in blocks of bounded size, by a hash of their id, and queries are searched
in blocks too: each task holds one block of either.  A query's best of all blocks are merged.
Blocks of queries are as large as memory allows, since the vectors are sent, and indexed, once for each.
Every vector is indexed.

A vector takes no part if it is null, zero, of another length than most, or holds null or
non-finite components.  A query is not its own neighbour.  Distances are Euclidean, in double
precision; ties go to the smaller id.  Rows that repeat id and vector count once.  An id with several
vectors is a neighbour by each of them, and each asks for neighbours of its own, under other ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lines projected on, and the share of windows a vector must be met in.  A window reaches as far
#: as the radius to either side: a neighbour at the radius is met in 68 % of the windows.
LINES, SHARE = 100, 0.6
BLOCK = 8_192
#: Bytes of the queries that a task holds.
QUERY_BYTES = 32 << 20


class Block:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lines = np.random.default_rng(7).standard_normal((vectors.shape[1], LINES))
        places = (self.vectors @ self.lines).T
        self.order = np.argsort(places, axis=1, kind="stable")
        self.sorted = np.take_along_axis(places, self.order, axis=1)
        self.step = float(places.std()) or 1.0

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and distances of up to ``k`` neighbours, nearest first."""
        n, at = len(self.ids), query @ self.lines
        met, seen = np.zeros(n, np.int16), self.ids == query_id
        k = min(k, n - int(seen.sum()))
        low = high = np.array([np.searchsorted(s, x) for s, x in zip(self.sorted, at)])
        best, distances, radius = np.zeros(0, np.int64), np.zeros(0), 0.7 * self.step
        while k:
            new_low = np.array([np.searchsorted(s, x - radius) for s, x in zip(self.sorted, at)])
            new_high = np.array([np.searchsorted(s, x + radius, "right") for s, x in zip(self.sorted, at)])
            for line, a, b, c, d in zip(self.order, new_low, low, high, new_high):
                met[line[a:b]] += 1
                met[line[c:d]] += 1
            low, high = new_low, new_high
            new = np.flatnonzero((met >= SHARE * LINES) & ~seen)
            seen[new] = True
            best = np.concatenate([best, new])
            distances = np.concatenate([distances, np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))])
            nearest = np.lexsort((self.ids[best], distances))[:k]
            best, distances = best[nearest], distances[nearest]
            if len(best) == k and (distances[-1] <= radius or seen.all()):
                break
            radius = min(distances[-1], 1.3 * radius) if len(best) == k else 1.3 * radius
        return self.ids[best], distances


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest of all other vectors for each row where ``queries`` holds:
    query_id, rank (from 1), ``key``, score (the distance)."""
    known = vectors.where(F.col(key).isNotNull() & F.coalesce(usable(F.col(vector)), F.lit(False)))
    known = known.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), queries.alias("asks"))
    lengths = known.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return known.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(key), F.lit(0.0).alias("score")).limit(0)
    known = known.where(F.size("v") == lengths["size"])
    blocks = -(-lengths["count"] // BLOCK)
    query_blocks = -(-known.where("asks").count() * 8 * lengths["size"] // QUERY_BYTES) or 1

    def dealt(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    known = known.withColumn("same", F.xxhash64("v"))
    indexed = known.select("id", "v", "same", dealt(blocks, 1).alias("block"), all_of(query_blocks).alias("part"))
    asking = known.where("asks").select("id", "v", "same", dealt(query_blocks, 2).alias("part"), all_of(blocks).alias("block"))

    def search(there: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(there) and len(asked):
            there, asked = there.drop_duplicates(["id", "same"]), asked.drop_duplicates(["id", "same"])
            block = Block(there["id"].to_numpy(), np.stack(there["v"]))
            for q, v, same in zip(asked["id"], asked["v"], asked["same"]):
                ids, scores = block.search(q, v, k)
                found.append(pd.DataFrame({"query_id": q, "same": same, "id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "same": [], "id": [], "score": []})

    each = indexed.groupBy("block", "part").cogroup(asking.groupBy("block", "part")).applyInPandas(search, "query_id bigint, same bigint, id bigint, score double")
    ranked = each.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "same").orderBy("score", "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
