"""Pack token pieces of documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence. Pieces are dealt at random into groups of
bounded size, and each group is packed on its own by first-fit decreasing: the longest piece first,
each into the first sequence with room. A tournament tree over the room left in the sequences finds
that one in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tokens import encoder
from candlewick.llm.words import slices
from candlewick.session import work_dir

LENGTH = 2048
END_ID = 1
#: Documents, and bytes of text, in a group that is packed on its own, about. A token has at least one byte.
GROUP, GROUP_BYTES = 50_000, 64_000_000

_PIECE = "struct<start:long,length:int,ids_crc32:long,doc_tokens:long,ids:binary>"


def token_pieces(docs: DataFrame, tokenizer_dir: str, length: int = LENGTH, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens and ids.

    A document is the ids of its text and then `end_id`; null and empty texts are `end_id` alone.
    ids holds little-endian 32-bit numbers, ids_crc32 their checksum; without `with_ids`, ids is null.
    """
    pieces = _pieces(tokenizer_dir, length, end_id, with_ids)(F.col("text").cast("string"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(pieces).alias("piece")).select("doc_id", "piece.*")


def pack(pieces: DataFrame, groups: int, length: int = LENGTH) -> DataFrame:
    """Add sequence_id and offset to pieces that have a column `length`, at most `length` each.

    Offsets in a sequence are gapless from 0. Existing columns of these names are replaced, all
    others are carried along. The result depends on the rows and on `groups` alone.
    """
    pieces = pieces.drop("sequence_id", "offset")
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).cast("int")
    dealt = pieces.repartitionById(groups, group)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.mapInArrow(_packed(length), f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str, length: int = LENGTH, with_ids: bool = True, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """The pieces of all documents with their places in sequences.

    Only sizes take part in the packing. The ids stay in a stored table and meet their places at the end.
    """
    size = docs.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length(F.col("text").cast("string"))), F.lit(0)).alias("bytes")).first()
    groups = max(size["rows"] // GROUP, size["bytes"] // group_bytes) + 1
    pieces = token_pieces(docs, tokenizer_dir, length, with_ids=with_ids)
    if not with_ids:
        return pack(pieces, groups, length)
    path = work_dir(docs.sparkSession, "token-pieces")
    pieces.withColumn("piece", F.monotonically_increasing_id()).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    places = pack(stored.drop("ids"), groups, length).select("piece", "sequence_id", "offset")
    return stored.join(places, "piece").drop("piece")


def _pieces(folder: str, length: int, end_id: int, with_ids: bool):
    kind = pa.struct([("start", pa.int64()), ("length", pa.int32()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])

    @F.arrow_udf(f"array<{_PIECE}>")
    def cut(text: pa.Array) -> pa.Array:
        starts, lengths, sums, totals, bodies, ends = [], [], [], [], [], [0]
        for a, b in slices(text):
            found = encoder(folder).encode(text[a:b])
            ids = np.insert(found.ids, found.first[1:], end_id).astype("<u4")
            first = found.first + np.arange(len(found.first))
            for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                for at in range(begin, end, length):
                    body = ids[at : min(at + length, end)].tobytes()
                    starts.append(at - begin)
                    lengths.append(len(body) // 4)
                    sums.append(zlib.crc32(body))
                    totals.append(end - begin)
                    bodies.append(body if with_ids else None)
                ends.append(len(starts))
        columns = [pa.array(x, f.type) for x, f in zip((starts, lengths, sums, totals, bodies), kind, strict=True)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(kind)))

    return cut


def _packed(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = first_fit(rows["length"].to_numpy(), length)
        group = TaskContext.get().partitionId()
        rows = rows.append_column("sequence_id", pa.array(sequence + (group << 32))).append_column("offset", pa.array(offset))
        yield from rows.to_batches(max_chunksize=10_000)

    return run


def first_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Put each length, in the order given, into the first bin with room: its bin and its offset there."""
    full = int((lengths == room).sum()) if len(lengths) and lengths[0] == room else 0
    rest = lengths[full:].tolist()
    leaves = 1 << max(len(rest) - 1, 0).bit_length()
    most = [room] * (2 * leaves)
    sequence, offset = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
    for i, size in enumerate(rest, full):
        node = 1
        while node < leaves:
            node *= 2
            if most[node] < size:
                node += 1
        sequence[i], offset[i] = full + node - leaves, room - most[node]
        most[node] -= size
        while node > 1:
            node //= 2
            left, right = most[2 * node], most[2 * node + 1]
            most[node] = left if left > right else right
    return sequence, offset
