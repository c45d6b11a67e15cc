"""Mix documents so that domains reach target weights, where a document may belong to several.

A classifier fitted on a bounded sample of labelled documents gives each document its chances
of belonging to each domain: naive Bayes over hashed words, with the evidence of a fixed number
of words, however long the text, so that mixed texts stay mixed.

Each document then gets a rate, how often it should be used: 1 or more, so that none is lost, or
0 or more if the total number of tokens is given.  The rates solve a
least-squares problem: each domain's expected tokens, the sum of rate x tokens x chance, shall
match its target.  Projected gradient steps run as one aggregation each; since a rate depends on
the chances alone, documents with equal chances (to three decimals) are summed up first.

A rate of 1.7 means one copy and, for a document chosen by its key's hash in seven cases of
ten, a second.  By default the target total begins as the smallest that thins out no domain and
rises while a domain exceeds its share, to twice that at most: texts that no repetition could
bring to the target shares are not repeated without end.

Null and empty texts have no tokens and equal chances.  All columns of the input are kept, but
columns beginning with ``mix_`` are replaced.  Repeated rows are mixed like others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.groups import staged
from sitepulse.llm.words import hashes, literal_array, whole, words

BUCKETS, SAMPLE = 1 << 12, 4_000
#: So many words' evidence decides a document's chances.
EVIDENCE = 20
STEPS, CLOSE = 60, 1e-4


def buckets_of(hashed: Column) -> Column:
    return F.transform(hashed, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def classifier(labelled: DataFrame, domains: list[str], key: str, text: str, domain: str, sample: int) -> list[list[float]]:
    """For each domain, the log chance of each bucket among its words."""
    labelled = labelled.where(F.col(domain).isin(domains))
    keys = labelled.where(F.col(key).isNotNull()).select(key).distinct().orderBy(F.xxhash64(key), key).limit(sample)
    keys = labelled.sparkSession.createDataFrame(keys.collect(), keys.schema)  # bounded by ``sample``
    counts = (
        labelled.join(F.broadcast(keys), key)
        .select(F.col(domain).alias("d"), F.explode(buckets_of(hashes(words(whole(text))))).alias("b"))
        .groupBy("d", "b")
        .count()
        .collect()  # at most one row per domain and bucket
    )
    table = {d: [1.0] * BUCKETS for d in domains}
    for r in counts:
        table[r["d"]][r["b"]] += r["count"]
    return [[math.log(n / sum(row)) for n in row] for row in table.values()]


def evidence(buckets: str, row: list[float]) -> Column:
    weights = literal_array(row)
    return F.aggregate(buckets, F.lit(0.0), lambda total, b: total + F.get(weights, b))


def memberships(docs: DataFrame, table: list[list[float]], text: str) -> DataFrame:
    """``docs`` with ``mix_tokens`` and ``mix_chances``, an array in the order of ``table``."""
    found = docs.withColumn("__b", buckets_of(hashes(words(whole(text)))))
    count = F.greatest(F.size("__b"), F.lit(1))
    sums = [evidence("__b", row) * EVIDENCE / count for row in table]
    found = found.withColumns({"mix_tokens": F.size("__b").cast("long"), "__s": F.array(*sums)})
    found = found.withColumn("__e", F.transform("__s", lambda s: F.exp(s - F.array_max("__s"))))
    total = F.aggregate("__e", F.lit(0.0), lambda a, b: a + b)
    return found.withColumn("mix_chances", F.transform("__e", lambda e: F.round(e / total, 3))).drop("__b", "__s", "__e")


def rate(found: DataFrame, weights: list[float], total: float | None) -> Column:
    """The rate as an expression over ``mix_chances``."""
    alike = staged(found.groupBy("mix_chances").agg(F.sum("mix_tokens").alias("mix_tokens")), "alike")
    chance = [F.get("mix_chances", F.lit(i)) for i in range(len(weights))]

    def expected(rates: Column) -> list[float]:
        row = alike.agg(*(F.sum(rates * F.col("mix_tokens") * c) for c in chance)).first()
        return [x or 0.0 for x in row]

    now = expected(F.lit(1.0))
    shares = [w / sum(weights) for w in weights]

    def needed(tokens: list[float]) -> float:
        """The smallest total of which no domain's tokens exceed its share."""
        return max((n / s for n, s in zip(tokens, shares) if s), default=0.0)

    least, most = F.lit(0.0 if total else 1.0), total or 2 * needed(now)
    total = total or needed(now)
    target = [total * s for s in shares]
    scale = [max(n, 1.0) for n in now]
    rates = F.greatest(least, sum((c * (t / s) for c, t, s in zip(chance, target, scale)), F.lit(0.0)))
    for _ in range(STEPS):
        reached = expected(rates)
        total = min(max(total, needed(reached)), most)
        gaps = [(e - total * share) / s for e, share, s in zip(reached, shares, scale)]
        if max(map(abs, gaps)) < CLOSE:
            break
        rates = F.greatest(least, rates - sum((c * g for c, g in zip(chance, gaps)), F.lit(0.0)))
    return rates


def rated(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], key: str = "doc_id", text: str = "text", domain: str = "lang", total: float | None = None, sample: int = SAMPLE, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``mix_tokens``, ``mix_chances`` (in the order of
    ``weights``), ``mix_rate`` and ``mix_copies``.  ``labelled`` has the key, a text and its domain."""
    docs = docs.drop(*(c for c in docs.columns if c.startswith("mix_")))
    table = classifier(labelled, list(weights), key, text, domain, sample)
    results = ["mix_tokens", "mix_chances"]
    found = staged(memberships(docs, table, text).select(*(keep or docs.columns), *results), "memberships")
    chosen = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_003)) / 1_000_003
    return found.withColumn("mix_rate", rate(found, list(weights.values()), total)).withColumn("mix_copies", F.floor(F.col("mix_rate") + chosen).cast("int"))


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], **options) -> DataFrame:
    """``docs`` with each row as often as the mix needs it."""
    found = rated(docs, labelled, weights, **options)
    return found.withColumn("__n", F.explode(F.array_repeat(F.lit(0), F.col("mix_copies")))).select(*(c for c in docs.columns if not c.startswith("mix_")))
