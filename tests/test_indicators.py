import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.operators import indicators as I
from candlewick.operators.smoothing import with_blocks, with_ema
from candlewick.plans.features import stock_features
from tests.helpers import bars_from_closes, column


def test_sma_five_rows(spark):
    df = I.with_sma(bars_from_closes(spark, [1, 2, 3, 4, 5]), (5,))
    assert column(df, "sma_5") == [None, None, None, None, 3.0]


def test_rsi_rising_ramp_is_100_after_warm_up(spark):
    closes = [100 + 20 * i / 59 for i in range(60)]
    rsi = column(I.with_rsi(bars_from_closes(spark, closes)), "rsi")
    assert rsi[:13] == [None] * 13
    assert all(abs(x - 100.0) < 1e-12 for x in rsi[13:])


def test_rsi_falling_is_zero_and_flat_is_null(spark):
    falling = column(I.with_rsi(bars_from_closes(spark, list(range(120, 60, -1)))), "rsi")
    assert falling[13:] == [0.0] * 47
    flat = column(I.with_rsi(bars_from_closes(spark, [100] * 60)), "rsi")
    assert flat == [None] * 60


def test_first_rsi_value(spark):
    closes = [100, 102, 101, 103, 102, 104, 103, 105, 104, 106, 105, 107, 106, 108]
    rsi = column(I.with_rsi(bars_from_closes(spark, closes)), "rsi")
    assert rsi[12] is None
    assert rsi[13] == pytest.approx(70.0)


def test_sample_deviation_bands_and_volatility(spark):
    f = stock_features(bars_from_closes(spark, list(range(1, 21))))
    row = f.orderBy(F.col("date").desc()).first()
    assert row["sma_20"] == pytest.approx(10.5)
    assert row["bollinger_upper"] == pytest.approx(10.5 + 2 * math.sqrt(35))
    assert row["bollinger_lower"] == pytest.approx(10.5 - 2 * math.sqrt(35))
    assert row["volatility_20"] is None


def test_flat_series(spark):
    f = stock_features(bars_from_closes(spark, [100] * 60)).orderBy("date").collect()
    assert all(r["rsi"] is None for r in f)
    assert all(r["bollinger_upper"] == pytest.approx(100) for r in f[19:])
    assert all(r["volatility_20"] == pytest.approx(0) for r in f[20:])
    assert f[19]["volatility_20"] is None
    assert not any(r["buy_flag"] or r["sell_flag"] or r["golden_cross"] or r["death_cross"] for r in f)


def test_macd_example(spark):
    f = stock_features(bars_from_closes(spark, [10, 11, 12, 11]))
    assert column(f, "macd") == pytest.approx([0, 0.079772, 0.221135, 0.249597], abs=1e-6)
    assert column(f, "signal_line") == pytest.approx([0, 0.015954, 0.056990, 0.095512], abs=1e-6)


@pytest.mark.parametrize("span", [3, 12, 26, 200])
def test_ema_matches_recurrence_across_many_blocks(spark, span):
    rng = np.random.default_rng(7)
    closes = list(100 + np.cumsum(rng.normal(0, 1, 3000)))
    df = with_ema(bars_from_closes(spark, closes), [("e", "close", span)])
    got = np.array(column(df, "e"))
    want = pd.Series(closes).ewm(span=span, adjust=False).mean().to_numpy()
    assert np.allclose(got, want, rtol=1e-11, atol=1e-9)


def _crosses(spark, fast, slow):
    rows = [("A", i, None if f is None else float(f), None if s is None else float(s))
            for i, (f, s) in enumerate(zip(fast, slow))]
    df = spark.createDataFrame(rows, "ticker string, date int, sma_50 double, sma_200 double")
    out = I.with_crosses(df).orderBy("date").collect()
    return [r["golden_cross"] for r in out], [r["death_cross"] for r in out]


def test_golden_cross_on_last_row(spark):
    golden, death = _crosses(spark, [10, 11, 11, 11, 13], [12] * 5)
    assert golden == [False, False, False, False, True]
    assert death == [False] * 5


def test_touch_then_cross(spark):
    golden, death = _crosses(spark, [11, 12, 13, 12, 11], [12] * 5)
    assert golden == [False, False, True, False, False]
    assert death == [False, False, False, False, True]


def test_no_cross_in_warm_up(spark):
    golden, death = _crosses(spark, [13, 13], [None, 12])
    assert golden == [False, False] and death == [False, False]


def test_buy_sell_thresholds(spark):
    rows = [(2.0, 1.0, 29.0), (2.0, 1.0, 30.0), (1.0, 2.0, 71.0), (1.0, 2.0, 70.0), (1.0, 2.0, None)]
    df = spark.createDataFrame(rows, "sma_20 double, sma_50 double, rsi double")
    out = I.with_buy_sell(df).collect()
    assert [(r["buy_flag"], r["sell_flag"]) for r in out] == [
        (True, False), (False, False), (False, True), (False, False), (False, False)
    ]


def test_tickers_do_not_affect_each_other_and_partitioning_does_not_matter(spark):
    a = bars_from_closes(spark, [100 + (i % 7) - i * 0.1 for i in range(260)], "A")
    b = bars_from_closes(spark, [50 + (i % 5) for i in range(240)], "B")
    together = stock_features(a.unionByName(b).repartition(5)).where("ticker = 'A'")
    alone = stock_features(a.coalesce(1))
    x = together.orderBy("date").toPandas()
    y = alone.orderBy("date").toPandas()
    pd.testing.assert_frame_equal(x, y, check_exact=False, rtol=1e-12)


def test_laws_on_real_bars(spark, medium):
    from candlewick.plans.indicators import load_features

    f = load_features(spark, medium)
    bad = f.where(
        (F.col("rsi") < 0) | (F.col("rsi") > 100)
        | (F.col("bollinger_lower") > F.col("sma_20") + 1e-9)
        | (F.col("sma_20") > F.col("bollinger_upper") + 1e-9)
        | (F.col("buy_flag") & F.col("sell_flag"))
        | F.col("buy_flag").isNull() | F.col("golden_cross").isNull()
    )
    assert bad.count() == 0


def test_the_transform_sorts_twice_while_rows_are_narrow(spark):
    plan = stock_features(bars_from_closes(spark, range(1, 30)))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[", plan.partition("== Initial Plan ==")[0])) == 2


def test_numbered_blocks_give_the_same_averages(spark):
    bars = bars_from_closes(spark, [50 + 20 * math.sin(i / 9) for i in range(1300)])
    alone = column(I.with_macd(bars), "signal_line")
    shared = column(I.with_macd(with_blocks(bars, 520), length=520), "signal_line")
    assert shared == pytest.approx(alone, rel=1e-9, abs=1e-12)
    with pytest.raises(ValueError, match="don't suit"):
        I.with_macd(with_blocks(bars, 100), length=100)
