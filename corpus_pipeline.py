"""Prepare documents for training: filter, remove near copies, mask private data, mix and encode.

Each stage takes the session, the documents its predecessor kept and the folder of the source
tables, and returns documents again; the last returns their token ids.  Every stage's result is
written before the next one starts, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import jobs, mixing, private_data, quality_rules, simhash
from sitepulse.llm.groups import staged


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.judge(docs, jobs.trusted_documents(spark, sf_dir)).where("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_copies(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data and secrets replaced by their kind."""
    return private_data.mask(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of scarce languages more than once."""
    return mixing.mix(docs, docs, jobs.MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return jobs.encoded_pieces(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_each),
    ("private data", mask_private_data),
    ("mixing", mix_languages),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
