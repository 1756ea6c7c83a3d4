"""Streaming sinks into the feature table: validate each micro-batch, then append new keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.quality import validate
from candlewick.plans.incremental import with_new_keys
from candlewick.schema import FEATURE_COLUMNS


def validated_append(table):
    """A ``foreachBatch`` function: the three checks, then an append of keys not yet stored.

    A failed check raises, which stops the query before anything of the micro-batch is written.
    Appending by key makes a replayed micro-batch (after a failure) add nothing twice. The rows are
    written once, straight into the table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*FEATURE_COLUMNS).persist()
        try:
            if rows.isEmpty():
                return
            validate(rows)
            low = rows.agg(F.min("date")).first()[0]
            table.append(with_new_keys(rows, table, low))
        finally:
            rows.unpersist()

    return write


def run_available(stream: DataFrame, checkpoint: str, sink) -> StreamingQuery:
    """Process everything available now from the checkpoint on, then stop."""
    q = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def run_available_to_files(
    stream: DataFrame, checkpoint: str, path: str, output_mode: str = "append"
) -> StreamingQuery:
    """Process everything available now into a Parquet file sink (exactly once), then stop."""
    q = (
        stream.writeStream.format("parquet")
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q
