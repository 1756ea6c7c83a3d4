"""Queries without reference SQL, checked against brute force or held-out accuracy."""

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from candlewick.functions.windows import series, with_long_moments
from candlewick.plans import analytics as A
from candlewick.plans import incremental as R
from candlewick.plans.features import stock_features
from candlewick.plans.indicators import load_clean_bars
from candlewick.schema import LANDED_BARS
from candlewick.session import work_dir
from candlewick.sources.bars import clean_bars
from candlewick.sources.feature_table import FeatureTable
from candlewick.sources.tables import read_table
from tests.helpers import bars_from_closes


def test_return_quantiles_within_allowed_rank_error(spark, medium):
    got = A.approx_return_quantiles(spark, medium).toPandas().set_index("ticker")
    rets = A.with_returns(load_clean_bars(spark, medium)).where("daily_return IS NOT NULL")
    pdf = rets.select("ticker", "daily_return").toPandas()
    for ticker, g in pdf.groupby("ticker"):
        v = np.sort(g["daily_return"].to_numpy())
        n = len(v)
        assert got.loc[ticker, "returns"] == n
        slack = max(1, math.floor(0.01 * n))
        for p, col in [(0.05, "q05"), (0.5, "q50"), (0.95, "q95")]:
            exact = math.ceil(p * n)
            ranks = np.nonzero(v == got.loc[ticker, col])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - exact)) <= slack


def test_active_tickers_within_five_percent(spark, medium):
    got = A.approx_active_tickers(spark, medium).toPandas()
    t = read_table(spark, medium, "trades").toPandas().drop_duplicates("trade_id")
    t["date"] = pd.to_datetime(t["trade_ts"], utc=True).dt.date
    t["venue"] = t["venue"].fillna("\0")
    exact = t.groupby(["date", "venue"]).agg(prints=("trade_id", "nunique"), n=("ticker", "nunique"))
    got["venue"] = got["venue"].fillna("\0")
    m = got.set_index(["date", "venue"]).join(exact, rsuffix="_x")
    assert len(m) == len(exact) and (m["prints"] == m["prints_x"]).all()
    assert (np.abs(m["tickers_approx"] - m["n"]) <= np.maximum(1, 0.05 * m["n"])).all()


def test_ar_fit_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    r = [0.0, 0.0, 0.0]
    for _ in range(600):
        r.append(0.001 + 0.3 * r[-1] - 0.2 * r[-2] + 0.1 * r[-3] + rng.normal(0, 0.01))
    closes = 100 * np.cumprod(1 + np.array(r[3:]))
    bars = bars_from_closes(spark, closes)
    got = A.ar_forecast_of(bars).where("step = 1").first()
    ret = closes[1:] / closes[:-1] - 1
    y = ret[3:]
    x = np.column_stack([np.ones(len(y)), ret[2:-1], ret[1:-2], ret[:-3]])
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.allclose([got[f"phi_{i}"] for i in range(4)], want, atol=1e-9)


def test_direction_classifier_learns_a_made_up_pattern(spark):
    # Made up for the test: closes rise after every down day and fall after every up day, so the
    # next direction is predictable from the last return.
    rng = np.random.default_rng(5)
    closes, c, up = [], 100.0, True
    for _ in range(900):
        c *= 1 + (1 if up else -1) * abs(rng.normal(0.01, 0.002))
        closes.append(c)
        up = not up
    f = stock_features(bars_from_closes(spark, closes, start=dt.date(2023, 1, 1)))
    scored = A.direction_model(f, train_end="2024-06-30", score_from="2024-07-01")
    known = scored.where("actual_up IS NOT NULL")
    accuracy = known.where(F.col("predicted_up") == F.col("actual_up")).count() / known.count()
    assert accuracy > 0.9
    # Scaling, training and scoring share rows that were worked out once.
    assert "Window" not in scored._jdf.queryExecution().executedPlan().toString()


def test_upsert_replaces_only_restated_tickers(spark):
    start = dt.date(2024, 1, 1)
    first = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)
    late = dt.datetime(2025, 7, 5, tzinfo=dt.timezone.utc)
    rows = []
    for t, base in (("AA", 50.0), ("BB", 70.0)):
        for i in range(300):
            d = start + dt.timedelta(days=i)
            c = base + (i % 11) * 0.5
            rows.append((t, dt.datetime.combine(d, dt.time()), c, c, c, c, c, 100 + i, first))
    # Made up for the test: a restated AA bar that lands later with a new price.
    d = start + dt.timedelta(days=100)
    rows.append(("AA", dt.datetime.combine(d, dt.time()), 1.0, 1.0, 1.0, 1.0, 1.0, 5, late))
    landed = spark.createDataFrame(rows, LANDED_BARS)
    table = FeatureTable(spark, f"{work_dir(spark, 't-upsert')}/features")
    original = stock_features(clean_bars(landed.where(F.col("ingested_at") == F.lit(first))))
    table.replace(original)
    written = R.upsert_restated(spark, landed, table, "2025-06-30 23:59:59")
    assert {r["ticker"] for r in written.select("ticker").distinct().collect()} == {"AA"}
    now = table.read()
    want_aa = stock_features(clean_bars(landed)).where("ticker = 'AA'")
    assert now.where("ticker = 'AA'").exceptAll(want_aa).count() == 0
    assert now.where("ticker = 'BB'").exceptAll(original.where("ticker = 'BB'")).count() == 0
    assert now.count() == original.count()


def test_long_frames_are_put_together_from_short_ones(spark):
    """Every row's frame would otherwise be gone through anew."""
    x = np.random.default_rng(5).normal(size=(80, 2))
    rows = [("A", i, float(a), float(b)) for i, (a, b) in enumerate(x)] + [("B", i, 0.1, 0.3) for i in range(30)]
    df = spark.createDataFrame(rows, "ticker string, date int, x double, y double")
    found = with_long_moments(df, {"xy": ("x", "y"), "xx": ("x", "x")}, 24, series())
    assert "-23, currentrow" not in found._jdf.queryExecution().optimizedPlan().toString()
    got = found.orderBy("ticker", "date").toPandas()
    a = got[got.ticker == "A"]
    assert a.xy.isna().sum() == 23
    np.testing.assert_allclose(a.xy[23:], a.x.rolling(24).cov(a.y)[23:], rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose(a.mean_x[23:], a.x.rolling(24).mean()[23:], rtol=1e-9, atol=1e-12)
    assert (got[got.ticker == "B"].xx.dropna() == 0).all()
