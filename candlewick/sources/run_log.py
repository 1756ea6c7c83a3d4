"""A table that tells what each scheduled run found, loaded or refused."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_LOG = "run_date date, ticker string, mark date, new_rows bigint, loaded_rows bigint, failed_check string"


class RunLog:
    """A Parquet log at ``path``, to which every run adds its rows once it has ended.

    A run has one row per ticker whose bars it read, also if that ticker had nothing new, and one with
    ticker NULL that holds the sums. ``new_rows`` counts the run's batch, ``loaded_rows`` what reached the
    table, and ``failed_check`` names the check that kept the batch out.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add(self, run_date, mark, read: DataFrame, batch: DataFrame | None, loaded: DataFrame | None, failed_check: str | None = None) -> None:
        """Log one run: the bars it read, and its batch and loaded rows if it had any."""
        rows = read.select("ticker").distinct().unionByName(self.spark.createDataFrame([(None,)], "ticker string"))
        rows = rows.select("ticker", F.lit(0).alias("new"), F.lit(0).alias("loaded"))
        for part, new in ((batch, 1), (loaded, 0)):
            if part is not None:
                rows = rows.unionByName(part.select("ticker", F.lit(new).alias("new"), F.lit(1 - new).alias("loaded")))
        sums = rows.rollup("ticker").agg(F.sum("new").alias("new_rows"), F.sum("loaded").alias("loaded_rows"), F.grouping_id().alias("total"))
        sums.where("ticker is not null or total = 1").select(
            F.lit(run_date).alias("run_date"),
            "ticker",
            F.lit(mark).cast("date").alias("mark"),
            "new_rows",
            "loaded_rows",
            F.lit(failed_check).cast("string").alias("failed_check"),
        ).coalesce(1).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(RUN_LOG).parquet(self.path)
