"""Turns raw documents into token ids for training, stage by stage.

Every stage takes (spark, docs, folder), works on all that the stage before it
kept, and returns a DataFrame that is written as Parquet and read again.

Documents without text or letters are in no language and go in the first stage,
unless they have no ``doc_id``: what can't be named isn't dropped.  Rows with the
same ``doc_id`` stay or go together.  Other columns are kept as they are, but for
one named like a column of token ids, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import bpe, decontamination, jaccard_join, language_id, secret_scan
from ticketlens.llm.queries import tokenizer_file
from ticketlens.llm.tables import with_keys
from ticketlens.sources.store import written


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    ids = dropped.select("doc_id").where("doc_id IS NOT NULL").distinct()
    return with_keys(docs, written(ids, "dropped"), "doc_id", "left_anti")


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the languages that the corpus declares."""
    found = language_id.identify(docs, language_id.fit(docs), declared=F.col("lang"), host=F.col("source"))
    return _without(docs, found.where("NOT kept"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are copies or near copies, keep the one with the least id."""
    return _without(docs, jaccard_join.similar_groups(docs).where("component_id <> doc_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, decontamination.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of credentials and random strings."""
    clean = secret_scan.redact(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each document."""
    return bpe.encode(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmark leaks", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
