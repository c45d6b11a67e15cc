"""Rule-based filtering of documents, with a likelihood ratio against trusted text.

The base rules reject documents of fewer than 50 words and those of which more than half
of the words stand in three-word runs that the text repeats.

The rest are compared with text that is trusted.  Single words and word pairs are hashed to
buckets; over the buckets there are two multinomials, one counted from the trusted documents
and one from the whole corpus.  A document's score is the mean over its n-grams of
log(trusted / corpus), so length does not matter.  It is kept if the score is no lower than
all but a small share of the trusted documents' own scores.

The trusted multinomial is counted from a sample of bounded size; the corpus counts cover every
document, and the threshold every trusted one.  Without any trusted document all scores are 0 and only the base rules
reject.  Null texts count as empty.  All columns of the input are kept; a column named like
one of the results is replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.words import hashes, literal_array, runs, whole, words

BUCKETS = 1 << 14
#: The share of trusted documents that may score below the threshold.
TRUSTED_BELOW = 0.001
#: How far below that share's score the threshold lies, so that texts much like the trusted ones stay.
SLACK = 0.01
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
SYMBOLS = r"[^#*$%&|<>]+"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(found: str) -> Column:
    """How many words stand in a three-word run that occurs twice or more; ``found`` names the runs' hashes."""
    placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = F.zip_with(placed, F.slice(placed, 2, 1 << 30), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    covered = F.flatten(F.transform(F.flatten(F.array_compact(pairs)), lambda i: F.array(i, i + 1, i + 2)))
    repeats = F.size(F.array_distinct(found)) < F.size(found)
    return F.when(repeats, F.size(F.array_distinct(covered))).otherwise(0)


def statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its counts, and the hashes of each text's words in ``__hashes``."""
    body = whole(text)
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    with_words = docs.withColumn("__words", words(body)).withColumn("__hashes", hashes(F.col("__words")))
    return (
        with_words.withColumns({"__runs": runs(F.col("__hashes"), 3), "__lines": lines})
        .withColumns(
            {
                "n_words": F.size("__words").cast("long"),
                "word_chars": F.length(F.array_join("__words", "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(body, SYMBOLS, "")).cast("long"),
                "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
                "n_repeat_words": repeated_words("__runs").cast("long"),
            }
        )
        .drop("__words", "__runs", "__lines")
    )


def buckets_of(hashed: Column, buckets: int) -> Column:
    """The buckets of all single words and word pairs."""
    return F.transform(F.concat(hashed, runs(hashed, 2)), lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def log_ratios(docs: DataFrame, trusted_keys: DataFrame, key: str, text: str, buckets: int) -> list[float]:
    """log(trusted / corpus) of each bucket, from all n-grams of all documents."""
    marked = docs.select(F.col(key).alias("__key"), hashes(words(whole(text))).alias("__hashes")).join(
        F.broadcast(trusted_keys.select(F.col(key).alias("__key"), F.lit(1).alias("__trusted"))), "__key", "left"
    )
    counts = (
        marked.select("__trusted", F.explode(buckets_of(F.col("__hashes"), buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("corpus"), F.count("__trusted").alias("trusted"))
        .collect()  # at most one row per bucket
    )
    corpus, trusted = sum(r["corpus"] for r in counts), sum(r["trusted"] for r in counts)
    ratios = [0.0] * buckets
    for r in counts if trusted else []:
        ratios[r["bucket"]] = math.log((r["trusted"] + 1) / (trusted + buckets)) - math.log((r["corpus"] + 1) / (corpus + buckets))
    return ratios


def score(hashed: Column, ratios: list[float]) -> Column:
    """The mean log ratio of the n-grams of a text with these word hashes; 0 without words."""
    weights = literal_array(ratios)
    total = F.aggregate(buckets_of(hashed, len(ratios)), F.lit(0.0), lambda s, b: s + F.get(weights, b))
    return F.coalesce(F.try_divide(total, F.greatest(2 * F.size(hashed) - 1, F.lit(0))), F.lit(0.0))


def judge(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 10_000, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with the counts above, ``base_failed``, ``trust`` (the score) and ``kept``.

    ``trusted`` holds keys of trusted documents.  All of them set the threshold; ``sample`` at
    most, by a hash of the key, set the trusted multinomial.
    """
    known = trusted.select(key).where(F.col(key).isNotNull()).distinct()
    keys = known.orderBy(F.xxhash64(key), key).limit(sample)
    keys = docs.sparkSession.createDataFrame(keys.collect(), keys.schema)  # bounded by ``sample``
    ratios = log_ratios(docs, keys, key, text, buckets)
    # Scored before the join, which then moves keys and scores, not texts.  (A semi-join would be
    # moved below the scoring.)  Rounded, so that the quantile counts a bounded number of values.
    hashed = docs.select(key, hashes(words(whole(text))).alias("h")).where(F.size("h") >= MIN_WORDS)
    scores = hashed.select(key, F.round(score(F.col("h"), ratios), 4).alias("s"))
    threshold = scores.join(known, key).agg(F.percentile("s", F.lit(TRUSTED_BELOW)).alias("t")).first()["t"]

    kept = [c for c in docs.columns if c not in {*STATISTICS, "base_failed", "trust", "kept"} - {key, text}]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        statistics(docs.select(*kept), text)
        .withColumns({"base_failed": failed, "trust": score(F.col("__hashes"), ratios)})
        .withColumn("kept", ~F.col("base_failed") & (F.col("trust") >= F.lit(-SLACK if threshold is None else threshold - SLACK)))
        .drop("__hashes")
    )
