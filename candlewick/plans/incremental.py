"""Incremental runs: read the mark, compute features over a lookback, stage, validate, append.

A run is one call with its ``as_of`` date and table locations as parameters. Only small values
reach the driver: the mark, whether the batch is empty, and the three quality counts. The batch
is checkpointed once (to the shared ``spark.checkpoint.dir``) and staged once, so every later
step, including a retry after a lost executor, sees the same rows.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.quality import QualityGateError, validate
from candlewick.plans.features import stock_features
from candlewick.schema import FEATURE_COLUMNS, FEATURES
from candlewick.sources.bars import clean_bars
from candlewick.sources.run_log import RunLog
from candlewick.sources.stage import read_stage, write_stage

log = logging.getLogger(__name__)

LOOKBACK_DAYS = 365
INITIAL_YEARS = 2


def _date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def window_start(mark, as_of, lookback_days: int = LOOKBACK_DAYS, initial_years: int = INITIAL_YEARS):
    """First date a run reads: the mark minus the lookback, or ``as_of`` minus the initial years.

    Months are calendar months: the same day of month, or the month's last day.
    """
    mark, as_of = _date(mark), _date(as_of)
    if mark is not None:
        return mark - dt.timedelta(days=lookback_days)
    months = as_of.year * 12 + as_of.month - 1 - 12 * initial_years
    y, m = divmod(months, 12)
    m += 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(as_of.day, last))


def history_window(
    bars: DataFrame,
    mark=None,
    as_of="2025-09-12",
    lookback_days: int = LOOKBACK_DAYS,
    initial_years: int = INITIAL_YEARS,
) -> DataFrame:
    """Bars a run needs: from the mark minus the lookback (or the initial years) through as_of."""
    start = window_start(mark, as_of, lookback_days, initial_years)
    return bars.where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(_date(as_of))))


def per_ticker_window(
    bars: DataFrame,
    marks: DataFrame,
    as_of,
    lookback_days: int = LOOKBACK_DAYS,
    initial_years: int = INITIAL_YEARS,
) -> DataFrame:
    """Bars from each ticker's own mark minus the lookback; tickers without a mark get the
    initial window. Adds the ticker's ``mark`` column. The join is on the window key, so it
    shares the exchange that the indicator windows need."""
    first = F.lit(window_start(None, as_of, lookback_days, initial_years))
    start = F.coalesce(F.date_sub(F.col("mark"), lookback_days), first)
    return (
        bars.join(marks, "ticker", "left")
        .where((F.col("date") >= start) & (F.col("date") <= F.lit(_date(as_of))))
    )


def new_rows(features: DataFrame, mark=None) -> DataFrame:
    """Feature rows dated strictly after the mark; with a per-ticker ``mark`` column, after it."""
    if mark is None and "mark" in features.columns:
        return features.where(F.col("mark").isNull() | (F.col("date") > F.col("mark")))
    if mark is None:
        return features
    return features.where(F.col("date") > F.lit(_date(mark)))


def high_water_marks(features: DataFrame | None, spark: SparkSession) -> DataFrame:
    """One row with ticker NULL and the latest date overall, plus one row per ticker.

    A missing table (None) or an empty one gives the single row (NULL, NULL): a first run.
    """
    schema = "ticker string, mark date"
    if features is None:
        return spark.createDataFrame([(None, None)], schema)
    per = features.groupBy("ticker").agg(F.max("date").alias("mark"))
    overall = features.agg(F.max("date").alias("mark")).select(
        F.lit(None).cast("string").alias("ticker"), "mark"
    )
    return overall.unionByName(per)


def batch_counts_of(batch: DataFrame) -> DataFrame:
    """Rows per ticker plus a total row with ticker NULL (one partial aggregate)."""
    per = batch.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
    total = batch.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(None).cast("string").alias("ticker"), "rows"
    )
    return per.unionByName(total)


def with_new_keys(batch: DataFrame, table, low: dt.date) -> DataFrame:
    """The batch rows whose (ticker, date) is not stored yet; ``low`` is the batch's earliest date.

    The stored keys are read only from that date on (whole year folders are skipped). Which files
    they come from is settled by this call, so the rows can be appended to the same table.
    """
    stored = table.read_since(low)
    return batch if stored is None else batch.join(
        stored.select("ticker", "date"), ["ticker", "date"], "left_anti"
    )


def append_new_keys(batch: DataFrame, table, low=None) -> DataFrame:
    """Append the batch rows whose (ticker, date) is not stored yet and return exactly those rows.

    The rows to append are checkpointed before the write, so the returned rows are the ones written
    even though the table changes. Stored rows are never updated.
    """
    batch = batch.select(*FEATURE_COLUMNS)
    if low is None:
        low = batch.agg(F.min("date")).first()[0]
    if low is None:
        return batch.limit(0)
    fresh = with_new_keys(batch, table, low).checkpoint(eager=True)
    table.append(fresh)
    return fresh


@dataclass
class RunResult:
    """What one run did: its mark, staged folder, appended rows and per-ticker counts."""

    as_of: dt.date
    mark: dt.date | None
    first_run: bool
    stage: str | None
    appended: DataFrame
    counts: DataFrame
    #: Latest date that this run stored, or else the mark that it began with.
    last: dt.date | None = None


def _empty_result(spark, as_of, mark, first_run) -> RunResult:
    empty = spark.createDataFrame([], FEATURES)
    return RunResult(as_of, mark, first_run, None, empty, batch_counts_of(empty), mark)


def _result(as_of, mark, first_run, stage, appended) -> RunResult:
    """Log how much was stored; the rows of each ticker are in ``counts``."""
    rows, last = appended.agg(F.count("*"), F.max("date")).first()
    log.info("run %s: %d new rows, staged in %s", as_of, rows, stage)
    return RunResult(as_of, mark, first_run, stage, appended, batch_counts_of(appended), last or mark)


def stage_validate_load(
    spark: SparkSession,
    batch: DataFrame,
    table,
    stage_root: str,
    run_date,
    replace: bool = False,
    low=None,
) -> tuple[str, DataFrame]:
    """Stage the batch as CSV, validate the staged rows, then load those same rows.

    A failed check raises before anything is written to the table. ``replace`` writes the rows
    as the table's new content (a first run); otherwise only new keys are appended.
    """
    path = write_stage(batch, stage_root, str(run_date))
    staged = read_stage(spark, path)
    try:
        validate(staged)
    except QualityGateError as e:
        e.stage = path
        raise
    if replace:
        staged = staged.checkpoint(eager=True)
        table.replace(staged)
        return path, staged
    return path, append_new_keys(staged, table, low)


def first_run_backfill(
    spark: SparkSession,
    landed: DataFrame,
    table,
    stage_root: str,
    as_of="2025-04-30",
    initial_years: int = INITIAL_YEARS,
    tickers: DataFrame | None = None,
) -> RunResult:
    """Load the initial years of history with features into a missing or empty table."""
    bars = clean_bars(_only(landed, tickers))
    return _run_on_bars(spark, bars, table, stage_root, _date(as_of), None, LOOKBACK_DAYS, initial_years)


def _only(landed: DataFrame, tickers: DataFrame | None) -> DataFrame:
    if tickers is None:
        return landed
    return landed.join(tickers.select("ticker").distinct(), "ticker", "left_semi")


def _run_on_bars(
    spark: SparkSession, bars: DataFrame, table, stage_root: str, as_of, mark, lookback_days: int, initial_years: int
) -> RunResult:
    """A run from one mark for all tickers; without a mark, a first run.

    Whether there is anything new is seen from the bars alone, before any indicator is computed.
    The batch is computed once, by the stage write; every later step reads the stage.
    """
    first_run = mark is None
    window = history_window(bars, mark, as_of, lookback_days, initial_years)
    if new_rows(window, mark).isEmpty():
        log.info("run %s: no new rows after %s", as_of, mark)
        return _empty_result(spark, as_of, mark, first_run)
    batch = stock_features(window, after=mark)
    low = None if first_run else mark + dt.timedelta(days=1)
    path, appended = stage_validate_load(spark, batch, table, stage_root, as_of, replace=first_run, low=low)
    return _result(as_of, mark, first_run, path, appended)


def daily_run(
    spark: SparkSession,
    landed: DataFrame,
    table,
    stage_root: str,
    as_of="2025-09-12",
    lookback_days: int = LOOKBACK_DAYS,
    initial_years: int = INITIAL_YEARS,
    tickers: DataFrame | None = None,
    per_ticker: bool = False,
) -> RunResult:
    """One scheduled run as of a date.

    With one global mark (the default) a missing or empty table makes the run a first run. With
    ``per_ticker`` each ticker starts from its own latest stored date, and a ticker without one
    gets the initial window, so a lagging ticker's gap is filled. ``tickers`` limits the run to
    a list; other tickers are neither read nor written.
    """
    as_of = _date(as_of)
    bars = clean_bars(_only(landed, tickers))
    if not per_ticker:
        return _run_on_bars(spark, bars, table, stage_root, as_of, table.mark(), lookback_days, initial_years)
    stored = table.read()
    marks = (
        stored.groupBy("ticker").agg(F.max("date").alias("mark"))
        if stored is not None
        else spark.createDataFrame([], "ticker string, mark date")
    )
    window = per_ticker_window(bars, marks, as_of, lookback_days, initial_years)
    feats = stock_features(window.drop("mark")).join(marks, "ticker", "left")
    batch = new_rows(feats).select(*FEATURE_COLUMNS).checkpoint(eager=True)
    if batch.isEmpty():
        log.info("run %s: no new rows", as_of)
        return _empty_result(spark, as_of, None, False)
    path, appended = stage_validate_load(spark, batch, table, stage_root, as_of)
    return _result(as_of, None, False, path, appended)


def catch_up(
    spark: SparkSession,
    landed: DataFrame,
    table,
    stage_root: str,
    first_day,
    last_day,
    lookback_days: int = LOOKBACK_DAYS,
    initial_years: int = INITIAL_YEARS,
    run_log: RunLog | None = None,
) -> DataFrame:
    """One daily run per calendar day from ``first_day`` through ``last_day``, in order.

    Each run starts from the mark the previous one left. A run whose batch fails a check stores nothing,
    and the next day's run follows from the same mark; any other error ends the sequence. The clean bars
    that the runs can need are computed once and kept, since the landed data does not change during the
    sequence; they are kept by ticker and date, so that no run has to shuffle or sort them. Returns all appended rows; ``run_log`` also keeps what each run did.
    """
    day, end = _date(first_day), _date(last_day)
    mark = table.mark()
    start = window_start(mark, day, lookback_days, initial_years)
    bars = clean_bars(landed).where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end)))
    bars = bars.repartition("ticker").sortWithinPartitions("ticker", "date").persist()
    appended = spark.createDataFrame([], FEATURES)
    while day <= end:
        found, failed, stage, loaded = mark, None, None, None
        try:
            result = _run_on_bars(spark, bars, table, stage_root, day, mark, lookback_days, initial_years)
        except QualityGateError as e:
            log.error("run %s: stored nothing, %s", day, e)
            failed, stage = e.check, e.stage
        else:
            mark, stage = result.last, result.stage
            if stage:
                loaded = result.appended
                appended = appended.unionByName(loaded)
        if run_log:
            read = history_window(bars, found, day, lookback_days, initial_years)
            batch = spark.read.csv(stage, header=True) if stage else None
            run_log.add(day, found, read, batch, loaded, failed)
        day += dt.timedelta(days=1)
    bars.unpersist()
    return appended


def rebuild(spark: SparkSession, landed: DataFrame, table) -> DataFrame:
    """Recompute features over all history and make them the table's content in one step."""
    table.replace(stock_features(clean_bars(landed)))
    return table.read()


def upsert_restated(
    spark: SparkSession,
    landed: DataFrame,
    table,
    since: str = "2025-06-30 23:59:59",
) -> DataFrame:
    """Recompute and merge the tickers whose stored history the provider restated.

    A ticker is affected when a row of it landed after ``since`` with a date on or before the
    ticker's latest stored date. For those tickers, features over all their clean bars up to that
    date replace their stored rows (updated, inserted, or removed when no clean bar backs them);
    other tickers keep their rows. Without affected tickers nothing is written. The merged content is written as a new table version, so
    readers never see a half-merged ticker. Returns the rows written for affected tickers.
    """
    from candlewick.functions.dates import utc_instant
    from candlewick.sources.bars import with_bar_date

    stored = table.read()
    if stored is None:
        raise ValueError("nothing stored to merge into")
    last = stored.groupBy("ticker").agg(F.max("date").alias("last_date"))
    late = with_bar_date(landed).where(F.col("ingested_at") > utc_instant(since))
    affected = (
        late.join(last, "ticker")
        .where(F.col("date") <= F.col("last_date"))
        .select("ticker", "last_date")
        .distinct()
        .checkpoint(eager=True)
    )
    if affected.isEmpty():
        return spark.createDataFrame([], FEATURES)
    bars = clean_bars(landed.join(affected.select("ticker"), "ticker", "left_semi"))
    bars = bars.join(affected, "ticker").where(F.col("date") <= F.col("last_date")).drop("last_date")
    recomputed = stock_features(bars).checkpoint(eager=True)
    kept = stored.join(affected.select("ticker"), "ticker", "left_anti")
    table.replace(kept.unionByName(recomputed, allowMissingColumns=True), table.added_columns())
    return recomputed
