"""Staged feature batches: CSV with a header, one folder per run date.

The stage is written once and read by both the validation and the load, so both see exactly the
same rows. Reading goes by header name and coerces every field, so a hand-edited or foreign
stage (pandas' ``True``/``inf`` dialect included) reads into the declared feature schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.numeric import coerce_boolean, coerce_double, coerce_long
from candlewick.schema import FEATURE_COLUMNS, FEATURES, FLAG_COLUMNS


def stage_path(root: str, run_date: str) -> str:
    """The folder of one run date's stage."""
    return f"{root.rstrip('/')}/run_date={run_date}"


def write_stage(batch: DataFrame, root: str, run_date: str) -> str:
    """Write the batch as CSV under its run date's folder and return the folder.

    A header names the 21 feature columns in order; dates are ISO, NULL is an empty field and
    flags are ``true``/``false``. A rerun for the same run date replaces that folder's files.
    """
    path = stage_path(root, run_date)
    (
        batch.select(*FEATURE_COLUMNS)
        .write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def coerce_features(raw: DataFrame) -> DataFrame:
    """Text columns named as the features, coerced into the feature schema.

    Numbers that are empty, unparsable or non-finite become NULL; a volume of
    ``1200.0`` reads as 1200; dates are ISO text and anything else is NULL; flags accept
    ``true``/``false`` in any case.
    """
    cols = []
    for field in FEATURES.fields:
        c = F.col(f"`{field.name}`")
        if field.name == "ticker":
            cols.append(c.cast("string").alias("ticker"))
        elif field.name == "date":
            cols.append(F.try_to_date(F.trim(c.cast("string")), "yyyy-MM-dd").alias("date"))
        elif field.name == "volume":
            cols.append(coerce_long(c).alias("volume"))
        elif field.name in FLAG_COLUMNS:
            cols.append(coerce_boolean(c).alias(field.name))
        else:
            cols.append(coerce_double(c).alias(field.name))
    return raw.select(*cols)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """A staged batch read back by header name into the feature schema (see ``coerce_features``)."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return coerce_features(raw)
