"""Prepare a document corpus for training, from raw texts to packed sequences.

Each stage takes (spark, docs, folder), where docs holds what the stage before it kept and folder
the other tables, and returns a DataFrame. All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm.benchmark_leaks import without_leaking_documents
from candlewick.llm.corpus_tables import benchmark, documents, labels
from candlewick.llm.exact_copies import without_copies
from candlewick.llm.packing import pack_documents
from candlewick.llm.similar_documents import one_of_each_group
from candlewick.llm.toxicity import without_toxic_documents
from candlewick.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_toxic_documents(docs, labels(spark, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_leaking_documents(docs, benchmark(spark, folder))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in `folder`. Each result is written to shared storage and read again."""
    root = work_dir(spark, "corpus")
    docs = documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
