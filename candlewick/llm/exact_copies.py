"""Find exact copies with an extendible-hash index kept as files on shared storage.

The leading bits of a text's 64-bit key name a cell of the directory. Neighbouring cells share a
bucket until it holds more than `capacity` distinct texts; then the bucket splits, and the directory
doubles if the bucket was as deep as the directory. Each bucket is a key range with an owner task,
which keeps one entry for each chain of equal keys and equal bytes. Copies are merged before they
leave the task that read them, so a text that makes up a third of all rows is one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.session import work_dir

#: Distinct texts in a bucket before it splits.
CAPACITY = 200_000
#: The directory can double up to 2 ** 14 cells, and further with the number of texts.
DEEPEST = 14
ENTRIES = "key long, text_sha256 string, keep_id long, group_size long, bucket int"


def find_copies(docs: DataFrame, index_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they are the same once each run of white space is one space; null counts as
    empty. Of equal texts the row with the smallest doc_id is kept. Rows without doc_id are kept
    only if no copy has one; rows that repeat a kept doc_id are all marked as kept. Other columns
    are ignored. The index is written to `index_dir`, by default a new folder on shared storage.
    """
    spark = docs.sparkSession
    folder = index_dir or work_dir(spark, "copies")
    body = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    bodies = docs.select(F.col("doc_id").cast("long").alias("doc_id"), body.alias("body"))
    prints = bodies.select("doc_id", F.xxhash64("body").alias("key"), F.sha2("body", 256).alias("text_sha256"))
    prints.write.parquet(f"{folder}/keys")
    prints = spark.read.parquet(f"{folder}/keys")
    deepest = _deepest(prints.count(), capacity)
    directory = spark.createDataFrame(_directory(prints, capacity, deepest), "cell int, bucket int")
    write_index(bodies, directory, f"{folder}/index", deepest)
    index = spark.read.schema(ENTRIES).parquet(f"{folder}/index").select("key", "text_sha256", "keep_id", "group_size")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return prints.join(index, ["key", "text_sha256"]).select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that find_copies keeps, with their own columns."""
    gone = find_copies(docs).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def write_index(bodies: DataFrame, directory: DataFrame, path: str, deepest: int = DEEPEST) -> None:
    """Chain equal texts and write each bucket's entries: key, text_sha256, keep_id, group_size.

    Grouping by key and body compares the bytes of all texts whose keys are equal.
    """
    chains = bodies.groupBy(F.xxhash64("body").alias("key"), "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = chains.select(_cell("key", deepest).alias("cell"), "key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    owned = entries.join(directory, "cell").drop("cell").repartition("bucket").sortWithinPartitions("bucket", "key")
    owned.write.partitionBy("bucket").parquet(path)


def _deepest(texts: int, capacity: int) -> int:
    """Bits at which even distinct texts alone fill no bucket by half."""
    return max(DEEPEST, (texts // capacity).bit_length() + 1)


def _cell(key: str, deepest: int) -> Column:
    return F.shiftrightunsigned(key, 64 - deepest).cast("int")


def _directory(prints: DataFrame, capacity: int, deepest: int = DEEPEST) -> list[tuple[int, int]]:
    """The bucket of each cell. Counts of 2 ** deepest cells, a few for each bucket, come to the driver."""
    counts = [0] * (1 << deepest)
    for cell, n in prints.groupBy(_cell("key", deepest).alias("cell")).agg(F.approx_count_distinct("key")).toLocalIterator():
        counts[cell] = n
    buckets, overfull = [], [(0, 0)]
    while overfull:
        first, depth = overfull.pop()
        cells = 1 << (deepest - depth)
        if sum(counts[first : first + cells]) > capacity and depth < deepest:
            overfull += [(first + cells // 2, depth + 1), (first, depth + 1)]
        else:
            buckets.append((first, cells))
    return [(cell, n) for n, (first, cells) in enumerate(buckets) for cell in range(first, first + cells)]
