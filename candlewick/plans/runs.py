"""Run jobs over a data folder: marks, windows, batches, first loads, rebuilds and staging.

Jobs that write take their table and stage folders as parameters; without them they use a new
folder under the session's shared checkpoint folder, so a run never touches another run's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.plans import incremental as R
from candlewick.plans.features import stock_features
from candlewick.plans.features_sql import CLEAN_BARS_CTE, features_sql
from candlewick.plans.indicators import load_clean_bars, load_features
from candlewick.session import work_dir
from candlewick.sources.feature_table import FeatureTable
from candlewick.sources.stage import read_stage, write_stage
from candlewick.sources.tables import read_table

DEFAULT_MARK = "2025-06-30"
DEFAULT_AS_OF = "2025-09-12"


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Latest date overall (ticker NULL) and per ticker, of features over all clean bars."""
    return R.high_water_marks(load_features(spark, root), spark)


def history_window(
    spark: SparkSession, root: str, mark: str | None = DEFAULT_MARK, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """The clean bars a run with this mark (or a first run, for None) reads."""
    return R.history_window(load_clean_bars(spark, root), mark, as_of)


def run_batch(
    spark: SparkSession, root: str, mark: str = DEFAULT_MARK, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Features over the run's window, limited to rows after the mark."""
    window = R.history_window(load_clean_bars(spark, root), mark, as_of)
    return R.new_rows(stock_features(window), mark)


def new_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows a run with mark 2025-06-30 as of 2025-09-12 would stage."""
    return run_batch(spark, root)


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """New rows per ticker and in total for that run's batch."""
    return R.batch_counts_of(run_batch(spark, root))


def first_run_backfill(
    spark: SparkSession,
    root: str,
    table: str | None = None,
    stage: str | None = None,
    as_of: str = "2025-04-30",
) -> DataFrame:
    """Load two years of history with features into a missing or empty feature table."""
    work = work_dir(spark, "first-run")
    t = FeatureTable(spark, table or f"{work}/features")
    if t.mark() is not None:
        raise ValueError(f"feature table {t.root} already holds rows; this is not a first run")
    result = R.first_run_backfill(
        spark, read_table(spark, root, "price_history"), t, stage or f"{work}/stage", as_of
    )
    return result.appended


def full_feature_rebuild(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Recompute features over all history and replace the table's content in one step."""
    t = FeatureTable(spark, table or f"{work_dir(spark, 'rebuild')}/features")
    return R.rebuild(spark, read_table(spark, root, "price_history"), t)


def stage_write(
    spark: SparkSession,
    root: str,
    stage: str | None = None,
    run_date: str = DEFAULT_AS_OF,
    after: str = DEFAULT_MARK,
) -> DataFrame:
    """Stage the feature rows dated after ``after`` under the run date and read them back."""
    batch = load_features(spark, root).where(F.col("date") > F.to_date(F.lit(after)))
    path = write_stage(batch, stage or f"{work_dir(spark, 'stage')}/stage", run_date)
    return read_stage(spark, path)


def _range_sql(where: str, select: str) -> str:
    return features_sql(where) + "\n" + select


HIGH_WATER_MARK_SQL = features_sql() + """
SELECT NULL::VARCHAR AS ticker, max(date) AS mark FROM features
UNION ALL
SELECT ticker, max(date) AS mark FROM features GROUP BY ticker"""

HISTORY_WINDOW_SQL = f"""
WITH {CLEAN_BARS_CTE}
SELECT * FROM clean WHERE date BETWEEN DATE '2024-06-30' AND DATE '2025-09-12'"""

NEW_ROWS_SQL = _range_sql(
    "date BETWEEN DATE '2024-06-30' AND DATE '2025-09-12'",
    "SELECT * FROM features WHERE date > DATE '2025-06-30'",
)

BATCH_COUNTS_SQL = _range_sql(
    "date BETWEEN DATE '2024-06-30' AND DATE '2025-09-12'",
    """, b AS (SELECT * FROM features WHERE date > DATE '2025-06-30')
SELECT ticker, count(*) AS rows FROM b GROUP BY ticker
UNION ALL SELECT NULL, count(*) FROM b""",
)

FIRST_RUN_BACKFILL_SQL = _range_sql(
    "date BETWEEN DATE '2023-04-30' AND DATE '2025-04-30'", "SELECT * FROM features"
)

FULL_FEATURE_REBUILD_SQL = features_sql() + "\nSELECT * FROM features"

STAGE_WRITE_SQL = features_sql() + "\nSELECT * FROM features WHERE date > DATE '2025-06-30'"
