"""Incremental runs, staging, the feature table and the stream, on small built inputs."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.operators.quality import QualityGateError
from candlewick.operators.series import latest_features
from candlewick.plans import incremental as R
from candlewick.plans.features import stock_features
from candlewick.schema import LANDED_BARS
from candlewick.session import work_dir
from candlewick.sources.bars import clean_bars, daily_bars_from_trades
from candlewick.sources.feature_table import FeatureTable
from candlewick.sources.run_log import RunLog
from candlewick.sources.stage import read_stage, write_stage
from candlewick.sources.tables import input_bytes
from candlewick.streaming import sinks
from candlewick.streaming.features import feature_stream

START = dt.date(2024, 1, 1)
LANDED_AT = dt.datetime(2025, 1, 2, 2, 15, tzinfo=dt.timezone.utc)


def landed(spark, days=420, tickers=("AA", "BB"), bad_close_on=None):
    rows = []
    for t_i, t in enumerate(tickers):
        for i in range(days):
            d = START + dt.timedelta(days=i)
            c = 50 + t_i * 10 + (i % 9) - 0.02 * i
            if bad_close_on is not None and d == bad_close_on:
                c = -1.0
            at = LANDED_AT if d < dt.date(2025, 1, 1) else dt.datetime.combine(
                d, dt.time(22), tzinfo=dt.timezone.utc)
            rows.append((t, dt.datetime.combine(d, dt.time()), c, c + 1, c - 1, c, c, 1000 + i, at))
    return spark.createDataFrame(rows, LANDED_BARS)


def test_stage_round_trip_is_exact(spark):
    f = stock_features(clean_bars(landed(spark, 260)))
    path = write_stage(f, work_dir(spark, "t-stage"), "2025-01-31")
    back = read_stage(spark, path)
    assert [(x.name, x.dataType) for x in back.schema] == [(x.name, x.dataType) for x in f.schema]
    assert back.exceptAll(f).count() == 0 and f.exceptAll(back).count() == 0


def test_rerun_adds_nothing_and_first_run_on_missing_table(spark):
    work = work_dir(spark, "t-run")
    table = FeatureTable(spark, f"{work}/features")
    src = landed(spark)
    first = R.daily_run(spark, src, table, f"{work}/stage", "2024-12-31")
    assert first.first_run and first.appended.count() > 0
    second = R.daily_run(spark, src, table, f"{work}/stage", "2025-02-10")
    assert second.mark == dt.date(2024, 12, 31)
    n = second.appended.count()
    assert n == 2 * 41
    again = R.daily_run(spark, src, table, f"{work}/stage", "2025-02-10")
    assert again.appended.count() == 0
    keys = table.read().groupBy("ticker", "date").count().where("count > 1")
    assert keys.count() == 0


def test_failed_gate_leaves_table_untouched(spark):
    work = work_dir(spark, "t-gate")
    table = FeatureTable(spark, f"{work}/features")
    src = landed(spark, bad_close_on=dt.date(2025, 1, 20))
    R.daily_run(spark, src, table, f"{work}/stage", "2024-12-31")
    before = table.read().count()
    with pytest.raises(QualityGateError) as e:
        R.daily_run(spark, src, table, f"{work}/stage", "2025-02-10")
    assert e.value.check == "close_positive"
    assert table.read().count() == before


def test_replace_switches_versions(spark):
    work = work_dir(spark, "t-replace")
    table = FeatureTable(spark, f"{work}/features")
    f = stock_features(clean_bars(landed(spark, 100)))
    table.replace(f.where("ticker = 'AA'"))
    table.replace(f)
    assert table.versions() == [1, 2]
    assert table.read().count() == f.count()


def later_loads(spark, src):
    """Bars of another ticker that land after all of `src` and so complete its landing times."""
    last = src.agg(F.max("ingested_at")).first()[0]
    for days in (7, 14):
        at = last + dt.timedelta(days=days)
        yield spark.createDataFrame([("later", at, 1.0, 1.0, 1.0, 1.0, 1.0, 1, at)], LANDED_BARS)


def streamed(spark, name, parts, **options):
    """Land each part, then process what is there from the checkpoint on."""
    work = work_dir(spark, name)
    table = FeatureTable(spark, f"{work}/features")
    for part in parts:
        part.write.mode("append").parquet(f"{work}/landing")
        stream = spark.readStream.schema(LANDED_BARS).options(**options).parquet(f"{work}/landing")
        sinks.run_available(feature_stream(stream), f"{work}/ckpt", sinks.validated_append(table))
    return table.read().where("ticker <> 'later'").orderBy("ticker", "date").toPandas()


def test_stream_with_restart_equals_batch(spark):
    src = landed(spark, 300)
    cut = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    parts = [src.where(F.col("ingested_at") < cut), src.where(F.col("ingested_at") >= cut)]
    got = streamed(spark, "t-stream", [*parts, *later_loads(spark, src)])
    want = stock_features(clean_bars(src)).orderBy("ticker", "date").toPandas()
    pd.testing.assert_frame_equal(got, want, check_exact=False, rtol=1e-9, atol=1e-9)


def test_tickers_of_one_group_keep_series_of_their_own(spark, monkeypatch):
    """Series of different lengths, worked out in one call and over a restart, equal those of the batch."""
    monkeypatch.setattr("candlewick.streaming.features.GROUPS", 1)
    src = landed(spark, 420).union(landed(spark, 215, ["CC"])).union(landed(spark, 400, ["DD"]).where("bar_ts >= '2024-12-28'"))
    src = src.where("bar_ts <> '2025-01-01'")  # it landed before the load of all earlier dates
    cut = dt.datetime(2025, 1, 20, tzinfo=dt.timezone.utc)
    parts = [src.where(F.col("ingested_at") < cut), src.where(F.col("ingested_at") >= cut)]
    got = streamed(spark, "t-group", [*parts, *later_loads(spark, src)])
    want = stock_features(clean_bars(src)).orderBy("ticker", "date").toPandas()
    pd.testing.assert_frame_equal(got, want, check_exact=False, rtol=1e-9, atol=1e-9)


def test_stream_batches_are_written_to_the_table_alone(spark, tmp_path, monkeypatch):
    def checkpoint(*_args, **_kwargs):
        raise AssertionError("the batch was written a second time")

    table = FeatureTable(spark, str(tmp_path / "features"))
    f = stock_features(clean_bars(landed(spark, 30)))
    table.replace(f.where("date < '2024-01-20'"))
    stored = table.read().collect()
    monkeypatch.setattr(type(f), "checkpoint", checkpoint)
    for batch_id in (1, 1):
        sinks.validated_append(table)(f.withColumn("close", f.close + 1), batch_id)
    got = table.read().collect()
    assert len(got) == 60 and set(stored) < set(got)


def test_stream_keeps_a_load_that_is_spread_over_files(spark):
    """Later dates land first, one file per micro-batch, with a restart in between."""
    at = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    src = landed(spark, 60).withColumn("ingested_at", F.lit(at)).cache()
    cuts = [r[0] for r in src.select("bar_ts").distinct().orderBy(F.desc("bar_ts")).collect()][::20]
    parts = [src.where((F.col("bar_ts") <= hi) & (F.col("bar_ts") > lo)).coalesce(2) for hi, lo in zip(cuts, [*cuts[1:], dt.datetime(1970, 1, 1)])]
    got = streamed(spark, "t-bulk", [*parts, *later_loads(spark, src)], maxFilesPerTrigger=1)
    want = stock_features(clean_bars(src)).orderBy("ticker", "date").toPandas()
    pd.testing.assert_frame_equal(got, want, check_exact=False, rtol=1e-9, atol=1e-9)


def test_one_exchange_for_the_whole_transform(spark):
    bars = clean_bars(landed(spark, 50))
    work = work_dir(spark, "t-plan")
    bars.write.parquet(f"{work}/bars")
    f = stock_features(spark.read.parquet(f"{work}/bars"))
    plan = f._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Window" in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_catch_up_starts_a_missing_table_and_goes_on_from_its_mark(spark):
    work = work_dir(spark, "t-catch-up")
    table = FeatureTable(spark, f"{work}/features")
    src = landed(spark, 400)
    added = R.catch_up(spark, src, table, f"{work}/stage", "2025-01-30", "2025-02-02")
    want = stock_features(clean_bars(src)).where("date <= '2025-02-02'")
    assert added.count() == want.count() == table.read().count()
    assert table.mark() == dt.date(2025, 2, 2)


def test_catch_up_goes_on_after_a_failed_check_and_logs_it(spark):
    work = work_dir(spark, "t-bad-day")
    table, run_log = FeatureTable(spark, f"{work}/features"), RunLog(spark, f"{work}/log")
    src = landed(spark, 400)
    table.replace(stock_features(clean_bars(src)).where("date <= '2025-01-28'"))
    # One bad price on the 29th that the provider restates on the 31st would still be in the 30th's batch.
    bad = landed(spark, 395, tickers=("AA",), bad_close_on=dt.date(2025, 1, 29)).where("date(bar_ts) = '2025-01-29'")
    good_days = src.where("ticker <> 'AA' or date(bar_ts) <> '2025-01-29'")
    added = R.catch_up(spark, good_days.unionByName(bad), table, f"{work}/stage", "2025-01-28", "2025-01-30", run_log=run_log)
    assert added.count() == 0 and table.mark() == dt.date(2025, 1, 28)
    logged = sorted((r.run_date.day, r.ticker or "", r.mark.day, r.new_rows, r.loaded_rows, r.failed_check) for r in run_log.read().collect())
    names = ["", "AA", "BB"]
    assert logged == [
        *((28, t, 28, 0, 0, None) for t in names),
        *((29, t, 28, n, 0, "close_positive") for t, n in zip(names, (2, 1, 1))),
        *((30, t, 28, n, 0, "close_positive") for t, n in zip(names, (4, 2, 2))),
    ]
    # The restated bar lands, and the next run makes up for all missed days.
    R.catch_up(spark, src, table, f"{work}/stage", "2025-01-31", "2025-02-01", run_log=run_log)
    assert table.mark() == dt.date(2025, 2, 1)
    assert [r.loaded_rows for r in run_log.read().where("ticker is null and run_date > '2025-01-30'").orderBy("run_date").collect()] == [6, 2]


def test_upsert_writes_nothing_without_restated_tickers(spark):
    table = FeatureTable(spark, f"{work_dir(spark, 't-no-upsert')}/features")
    src = landed(spark, 100)
    table.replace(stock_features(clean_bars(src)))
    assert R.upsert_restated(spark, src, table).count() == 0
    assert table.versions() == [1]


def test_bars_from_trades_hash_and_combine_before_the_shuffle(spark):
    path = work_dir(spark, "t-trades-plan")
    spark.createDataFrame([(1, "A", LANDED_AT, 2.0, 3)], "trade_id long, ticker string, trade_ts timestamp, price double, size long").write.parquet(f"{path}/trades")
    plan = daily_bars_from_trades(spark.read.parquet(f"{path}/trades"))._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan and "SortAggregate" not in plan and "Sort [" not in plan


def test_features_of_a_very_large_close(spark):
    src = landed(spark, 30, tickers=("AA",))
    huge = src.withColumns({c: F.lit(1e21) for c in ("open", "high", "low", "close", "adj_close")}).withColumn("ticker", F.lit("HUGE"))
    rows = stock_features(clean_bars(src.unionByName(huge))).where("ticker = 'HUGE'").orderBy("date").collect()
    assert rows[18].sma_20 is None and rows[29].sma_20 == pytest.approx(1e21)
    assert rows[29].rsi is None and not rows[29].buy_flag


def test_only_new_rows_are_worked_out_and_equal_those_of_all(spark):
    bars = clean_bars(landed(spark, 230).unionByName(landed(spark, 215, tickers=("NEW",)).where("bar_ts >= '2024-07-25'")))
    day = dt.date(2024, 7, 28)
    want = R.new_rows(stock_features(bars), day).orderBy("ticker", "date").toPandas()
    only = stock_features(bars, after=day)
    assert "Window" not in only._jdf.queryExecution().executedPlan().toString()
    pd.testing.assert_frame_equal(only.orderBy("ticker", "date").toPandas(), want, check_exact=False, rtol=1e-9, atol=1e-9)


def test_runs_of_a_sequence_neither_shuffle_nor_sort_the_bars(spark, monkeypatch):
    plans = []

    def seen(bars, **options):
        features = stock_features(bars, **options)
        features.count()
        plans.append(features._jdf.queryExecution().executedPlan().toString().partition("InMemoryRelation")[0])
        return features

    monkeypatch.setattr(R, "stock_features", seen)
    table = FeatureTable(spark, f"{work_dir(spark, 't-sequence')}/features")
    src = landed(spark, 400)
    table.replace(stock_features(clean_bars(src)).where("date <= '2025-01-28'"))
    R.catch_up(spark, src, table, f"{table.root}/stage", "2025-01-29", "2025-01-29")
    assert len(plans) == 1 and "Exchange" not in plans[0] and "Sort" not in plans[0]


def test_flat_prices_have_no_deviation_and_no_strength():
    found = latest_features(np.full(230, 0.1), np.full(230, 7), 3)
    assert (found["volatility_20"] == 0).all() and np.isnan(found["rsi"]).all()
    assert (found["bollinger_upper"] == found["bollinger_lower"]).all() and not found["golden_cross"].any()


def test_more_files_are_shared_by_more_tasks(spark):
    path = f"{work_dir(spark, 't-tasks')}/bars"
    clean_bars(landed(spark, 60)).write.parquet(path)
    bars = spark.read.parquet(path)
    size = input_bytes(bars)
    assert stock_features(bars, task_bytes=size // 20).rdd.getNumPartitions() >= 20
    assert "REPARTITION" not in stock_features(bars)._jdf.queryExecution().executedPlan().toString()
