"""Ready-made corpus jobs: each takes a session and the folder of the source tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import backoff, divergence, lexical_search, mixing, neighbours, pieces, private_data, quality_model, quality_rules, repeats, simhash, token_files, url_rules
from sitepulse.session import work_path

#: Ends each document in token files.
END_ID = 2
#: Target shares of tokens by language.
MIX = {"en": 0.5, "fr": 0.18, "de": 0.18, "es": 0.14}
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token ids, then read each back through the index: its place, length and checksum."""
    docs = table(spark, source_dir, "documents")
    files = token_files.write(docs, work_path(spark, "token-files"), tokenizer("byte_bpe_50k.json"), END_ID)
    return files.read(docs).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def find_private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data and secrets in each document: counts by kind, and all spans."""
    found = private_data.find(table(spark, source_dir, "documents").select("doc_id", "text"))
    base = private_data.KINDS[:4]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in base]
    digest = F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def encoded_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of each document, with digests of the ids and of the text they decode to."""
    found = pieces.encode(docs.select("doc_id", "text"), tokenizer("piece_bpe_32k.model"))
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "ids")


def encode_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of pieces of each document, and digests of its ids and of the text they decode to."""
    return encoded_pieces(table(spark, source_dir, "documents")).drop("ids")


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for each document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, source_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score(table(spark, source_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def trusted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of the documents labelled as good."""
    return table(spark, source_dir, "labels").where("quality = 1").select("doc_id")


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    judged = quality_rules.judge(docs, trusted_documents(spark, source_dir))
    return judged.select("doc_id", *quality_rules.STATISTICS, "base_failed", "kept", "trust")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return neighbours.nearest(table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def group_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies it belongs to."""
    return simhash.groups(table(spark, source_dir, "documents"))


def rate_for_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often to use each document so that languages reach their target shares."""
    docs = table(spark, source_dir, "documents")
    return mixing.rated(docs, docs, MIX, keep=["doc_id"])


def judge_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the URL rules allow each page."""
    judged = url_rules.judge(table(spark, source_dir, "pages").select("page_id", "url"), url_rules.rule_table(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def remove_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's words, and what is left without passages of 35 words that occur elsewhere."""
    found = repeats.remove(table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def search_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by their words."""
    found = lexical_search.search(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")


def audit_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the terms each uses most above its language."""
    return divergence.audit(table(spark, source_dir, "documents"))


def score_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document's text is by a model of word pairs learned from four fifths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    found = backoff.score(table(spark, source_dir, "documents"), ~held_out)
    return found.select(F.col("key").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
