"""Audit how the sources of each language differ in their words.

Terms are runs of letters; each language keeps those found in at least ``MIN_DOCS`` of its
documents.  A source's share of a term is smoothed and held as a whole number of billionths, so
that all results are exact:

    share = 1 + floor(10^9 * (count + 5) / (all counts + 5 * kept terms))

Two kinds of findings come out.  ``pair`` gives for every source its distance to each other source of
the language, the sum over all kept terms of the difference in shares.  ``term`` gives the ``TOP``
terms that a source uses more than its language does.

The second needs no sort of all terms.  A term that is no more frequent in the source, no rarer
in the language and later in the alphabet than another cannot come before it.  So each partition
retains only terms that fewer than ``TOP`` others dominate in this way (a skyband), and only
these are ranked.

Null languages, sources and texts count as empty text, and repeated rows as documents of their
own.  A source without terms still has its distances.  Other columns of the input are ignored.
The distances take memory in a task by the square of a language's number of sources, as the
result itself does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.folded import NOT_LETTERS, Splitter, as_bytes, slices
from sitepulse.llm.groups import staged
from sitepulse.llm.words import whole

MIN_DOCS, TOP = 30, 50
#: A task passes its counts on when it holds so many.
HELD = 1_500_000
SHARE = "1 + CAST(1000000000 AS DECIMAL(10)) * ({n} + 5) DIV ({total} + 5 * kept)"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, by language and source."""
    split = Splitter(NOT_LETTERS)
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in found.items():
            terms = list(n)
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([lang]).take(pa.array(np.zeros(len(terms), np.int32))),
                    "source": pa.array([source]).take(pa.array(np.zeros(len(terms), np.int32))),
                    "term": pa.array(terms, pa.binary()),
                    "n": pa.array(list(n.values()), pa.int64()),
                    "docs": pa.array(list(map(docs.get, terms)), pa.int64()),
                }
            )
        found.clear()

    for batch in batches:
        langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
        for first, texts in slices(batch):
            for i, text in enumerate(texts, first):
                n, docs = found.setdefault((langs[i], sources[i]), (Counter(), Counter()))
                terms = split(text)
                n.update(terms)
                docs.update(set(terms))
            if sum(len(n) for n, _ in found.values()) > HELD:
                yield from flush()
    yield from flush()


def kept_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``term``, its count there (``n_lang``) and its count by source (``by``, a map)."""
    counted = docs.mapInArrow(count_terms, "lang string, source string, term binary, n long, docs long")
    return (
        counted.repartition("lang", "term")  # one shuffle serves both sums
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("n_lang"), F.sum("docs").alias("docs"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by"))
        .where(F.col("docs") >= MIN_DOCS)
        .select("lang", F.col("term").cast("string").alias("term"), "n_lang", "by")
    )


def totals(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """For each language its number of kept terms, their count, and all its sources with theirs, in order."""
    by_source = terms.select("lang", F.explode("by").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left")
    sources = sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources"))
    sums = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n_lang").alias("total_lang"))
    return sources.join(sums, "lang", "left").fillna(0, ["kept", "total_lang"])


def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each source of a language, the summed differences in shares to all its sources."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        shares = batch.column("shares")
        for lang in set(langs):
            rows = shares.filter(pa.array(langs == lang))
            table = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
            total = sums.setdefault(lang, np.zeros((table.shape[1],) * 2, np.int64))
            for i in range(table.shape[1]):
                total[i] += np.abs(table - table[:, i : i + 1]).sum(0)
    for lang, total in sums.items():
        yield pa.RecordBatch.from_pydict(
            {"lang": [lang] * len(total), "place": pa.array(range(len(total)), pa.int32()), "apart": pa.array(total.tolist(), pa.list_(pa.int64()))}
        )


def skyband(count: np.ndarray, count_lang: np.ndarray, place: np.ndarray, k: int) -> list[int]:
    """Rows that fewer than ``k`` others dominate: a count no lower, in the language no higher, and an earlier place."""
    retained: list[int] = []
    held = np.zeros((2, 1024), np.int64)
    # Whatever dominates a row comes before it in this order, and if k rows do, k retained ones do.
    for i in np.lexsort((place, count_lang, -count)).tolist():
        m = len(retained)
        if m < k or np.count_nonzero((held[0, :m] <= count_lang[i]) & (held[1, :m] < place[i])) < k:
            if m == held.shape[1]:
                held = np.concatenate([held, np.zeros_like(held)], axis=1)
            held[:, m] = count_lang[i], place[i]
            retained.append(i)
    return retained


def skybands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The skyband of each source over the terms of a task, merged batch by batch."""
    kept: dict[tuple[str, str], pa.Table] = {}
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for group in table.select(["lang", "source"]).group_by(["lang", "source"]).aggregate([]).to_pylist():
            lang, source = group["lang"], group["source"]
            same = pc.and_(pc.equal(table["lang"], lang), pc.equal(table["source"], source))
            rows = table.filter(same)
            if (lang, source) in kept:
                rows = pa.concat_tables([kept[lang, source], rows])
            place = pc.rank(rows["term"].combine_chunks(), tiebreaker="first").to_numpy(zero_copy_only=False).astype(np.int64)
            kept[lang, source] = rows.take(skyband(rows["n"].to_numpy(), rows["n_lang"].to_numpy(), place, TOP))
    for rows in kept.values():
        yield from rows.combine_chunks().to_batches()


def audit(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang``, ``source``, ``part`` (``pair`` or ``term``), ``item``, ``value`` and ``rank``, as described above."""
    docs = docs.select(whole(lang).alias("lang"), whole(source).alias("source"), as_bytes(text).alias("text"))
    terms = staged(kept_terms(docs), "kept-terms")
    about = staged(totals(docs, terms), "source-totals")
    known = terms.join(about, "lang")

    share = SHARE.format(n="coalesce(by[s.source], 0)", total="s.total")
    apart = (
        known.select("lang", F.expr(f"transform(sources, s -> {share})").alias("shares"))
        .mapInArrow(distances, "lang string, place int, apart array<long>")
        .select("lang", "place", F.posexplode("apart").alias("other", "value"))
        .groupBy("lang", "place", "other")
        .agg(F.sum("value").alias("value"))
    )
    sources = about.select("lang", F.posexplode("sources.source").alias("place", "source"), F.col("sources.source").alias("all"))
    pairs = (
        sources.select("lang", "place", "source", F.posexplode("all").alias("other", "item"))
        .where("place <> other")
        .join(apart, ["lang", "place", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )

    used = known.select("lang", "term", "n_lang", "kept", "total_lang", "by", F.explode("sources").alias("s")).withColumn("n", F.expr("by[s.source]"))
    more = used.where("n > 0").select(
        "lang", F.col("s.source").alias("source"), "term", "n", "n_lang",
        F.expr(f"{SHARE.format(n='n', total='s.total')} - ({SHARE.format(n='n_lang', total='total_lang')})").alias("value"),
    )
    few = more.where("value > 0").mapInArrow(skybands, "lang string, source string, term string, n long, n_lang long, value long")
    terms = few.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    # Ranked apart from the pairs, so that each task passes on only its own best terms.
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= TOP))
