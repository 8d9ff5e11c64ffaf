"""The operators applied to a folder of tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import bpe, conversation_tree, decontamination, embedding_dedup, jaccard_join, language_id, line_dedup, repeats
from ticketlens.llm import quality, secret_scan, variants, warc
from ticketlens.sources.store import scratch_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Places where a benchmark item, possibly edited, occurs in a document."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in each document: counts by kind, all spans, and a digest of the pattern spans."""
    found = secret_scan.scan(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    spans = F.col("secrets")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in secret_scan.KINDS]
    base = of(*secret_scan.BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
                        secret_scan.listed(spans).alias("spans"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text decoded from them."""
    coded = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"),
                       tokenizer_file("byte_bpe_50k.json"), decoded="decoded")
    return coded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; those in no known language are marked as not kept."""
    docs = _table(spark, folder, "documents")
    return language_id.identify(docs, language_id.fit(docs), declared=F.col("lang"), host=F.col("source"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each web page, from its text, the language that its markup names, and its address."""
    pages = _table(spark, folder, "pages").withColumn("text", F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " "))
    return language_id.identify(
        pages, language_id.fit(_table(spark, folder, "documents")), key="page_id",
        declared=F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z-]+)", 1),
        host=F.regexp_extract("url", r"(?i)^[a-z]+://(?:[^/@]*@)?([^/:?#]+)", 1))


def deduplicated_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings, with the number of links of each vector."""
    return embedding_dedup.near_duplicates(_table(spark, folder, "embeddings"))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages whose lines and sentences all occur earlier."""
    return line_dedup.remove_repeated_passages(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written to WARC archives and read back: size, digest and kind of each record."""
    archive = scratch_dir(spark, "warc")
    chunks = warc.read_archives(warc.write_archives(_table(spark, folder, "pages"), archive), archive)
    number = F.regexp_extract
    return warc.payloads(chunks).select(
        number("record_id", r"(-?\d+)$", 1).cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", number("refers_to", r"(-?\d+)$", 1).cast("long").alias("refers_to"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return jaccard_join.similar_groups(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 100-byte strings that occurred before: sizes, and a digest of what remains."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document, and whether it passes the rules of its language and source."""
    return quality.judge(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "unusual")


def conversation_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Shared beginnings of conversations, with the words that they save and a digest of the conversations ending there."""
    nodes, ends = conversation_tree.shared_beginnings(turns, conversations)
    digests = conversation_tree.id_digests(ends)
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_words").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of the texts, with the much more frequent word that each is a variant of."""
    return variants.group_variants(variants.count_words(docs)).select("word", "n", "n_near", "form", "form_n", "root")
