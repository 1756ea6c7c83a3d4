"""The corpus jobs over the tables of a data folder: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import benchmark_leaks, exact_copies, packing, repeated_passages, secrets, sharding, similar_documents, suffix_repeats, toxicity, url_filter
from candlewick.llm.corpus_tables import benchmark, documents, labels, pages


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are removed."""
    kept = repeated_passages.remove_repeated_passages(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score and decision for every document."""
    scored = toxicity.score_toxicity(documents(spark, folder).select("doc_id", "text"), labels(spark, folder).where(~is_held_out()))
    predicted = (F.col("toxicity") >= toxicity.THRESHOLD).cast("int")
    return scored.select("doc_id", is_held_out().alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"))


def document_shards(spark: SparkSession, folder: str, shards: int = sharding.SHARDS) -> DataFrame:
    """Every document's shard and slot, and its shard once there is one shard more."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = documents(spark, folder).select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(docs, sharding.layout(shards))
    grown = sharding.shard_of(F.col("doc_id"), sharding.layout(shards + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), grown.alias("grown_shard"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which of them is kept."""
    return exact_copies.find_copies(documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each known form every document holds, and where all secrets are."""
    found = secrets.find_secrets(documents(spark, folder))
    count = lambda kind: F.size(F.filter("base", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return similar_documents.similar_documents(documents(spark, folder))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    docs = documents(spark, folder).select("doc_id", "text")
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], with_ids=False).drop("ids")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is covered by benchmark passages, and by which items'."""
    found = benchmark_leaks.find_leaks(documents(spark, folder).select("doc_id", "text"), benchmark(spark, folder)).select("doc_id", "leaks.*")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x.end - x.start)
    items = F.col("items")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once 50-byte strings of earlier documents are removed."""
    kept = suffix_repeats.remove_repeated_strings(documents(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each crawled page."""
    return url_filter.judge_pages(pages(spark, folder))
