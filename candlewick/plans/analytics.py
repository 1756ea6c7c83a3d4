"""Analytics on clean bars: risk ratios, true range, beta, trends, sketches and models.

Rolling figures are window functions over one series per ticker, like the indicators. The
market return for beta is one row per trading date, and Spark chooses how to join it. Sketches (quantiles, distinct
counts) are partial aggregates, so a hot ticker or venue is combined before the shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.dates import utc_date
from candlewick.functions.windows import series, shift, trailing, with_long_moments
from candlewick.plans.features_sql import CLEAN_BARS_CTE
from candlewick.plans.indicators import load_clean_bars, load_features
from candlewick.session import checkpoint_root
from candlewick.sources.tables import read_table

TRADING_DAYS = 252


def with_returns(bars: DataFrame) -> DataFrame:
    w = series()
    return bars.withColumn("__n", F.row_number().over(w)).withColumn(
        "daily_return", F.try_divide(F.col("close"), shift("close", w)) - F.lit(1.0)
    )


def sharpe_of(bars: DataFrame, n: int = TRADING_DAYS) -> DataFrame:
    """Annualised rolling Sharpe ratio of daily returns over n rows, zero risk-free rate."""
    df = with_long_moments(with_returns(bars).select("ticker", "date", "daily_return"), {"__v": ("daily_return", "daily_return")}, n, series())
    value = F.when(F.col("__v") > 0, F.col("mean_daily_return") / F.sqrt("__v") * F.lit(math.sqrt(n)))
    return df.select("ticker", "date", value.alias(f"sharpe_{n}"))


def sharpe_ratio(spark: SparkSession, root: str) -> DataFrame:
    return sharpe_of(load_clean_bars(spark, root))


def true_range_of(bars: DataFrame, n: int = 14) -> DataFrame:
    """True range against the previous close (high - low on the first row) and its n-row mean."""
    w = series()
    prev = shift("close", w)
    tr = F.when(prev.isNull(), F.col("high") - F.col("low")).otherwise(
        F.greatest(F.col("high"), prev) - F.least(F.col("low"), prev)
    )
    df = bars.select("ticker", "date", tr.alias("true_range"), F.row_number().over(w).alias("__n"))
    atr = F.when(F.col("__n") >= n, F.avg("true_range").over(trailing(w, n)))
    return df.select("ticker", "date", "true_range", atr.alias(f"atr_{n}"))


def average_true_range(spark: SparkSession, root: str) -> DataFrame:
    return true_range_of(load_clean_bars(spark, root))


def beta_of(bars: DataFrame, n: int = TRADING_DAYS) -> DataFrame:
    """Rolling beta of each ticker's returns to the equal-weighted mean return of all tickers.

    The market series has one row per trading date, whatever the number of tickers.
    """
    rets = with_returns(bars)
    market = (
        rets.where(F.col("daily_return").isNotNull())
        .groupBy("date")
        .agg(F.avg("daily_return").alias("market_return"))
    )
    joined = rets.join(market, "date", "left")
    pairs = {"__c": ("daily_return", "market_return"), "__v": ("market_return", "market_return")}
    df = with_long_moments(joined.select("ticker", "date", "daily_return", "market_return"), pairs, n, series())
    beta = F.when(F.col("__v") > 0, F.col("__c") / F.col("__v"))
    return df.select("ticker", "date", beta.alias(f"beta_{n}"))


def beta_to_market(spark: SparkSession, root: str) -> DataFrame:
    return beta_of(load_clean_bars(spark, root))


def trend_of(bars: DataFrame, n: int = 60, ahead: int = 5) -> DataFrame:
    """Least-squares line through each ticker's last n closes, projected ``ahead`` bars on.

    The last n rows come from a descending row number per ticker; the fit uses Spark's
    regression aggregates, which are partial and numerically stable.
    """
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    last = bars.withColumn("__k", F.row_number().over(w)).where(F.col("__k") <= n)
    x = (F.lit(n + 1) - F.col("__k")).cast("double")
    fit = last.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("__n"),
        F.max("date").alias("last_date"),
        F.regr_slope("close", x).alias("slope"),
        F.regr_intercept("close", x).alias("intercept"),
        F.regr_r2("close", x).alias("__r2"),
        F.min("close").alias("__lo"),
        F.max("close").alias("__hi"),
    )
    return fit.where(F.col("__n") == n).select(
        "ticker",
        "last_date",
        "slope",
        "intercept",
        (F.col("intercept") + F.lit(float(n + ahead)) * F.col("slope")).alias(f"forecast_{ahead}"),
        F.when(F.col("__lo") != F.col("__hi"), F.col("__r2")).alias("r2"),
    )


def trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    return trend_of(load_clean_bars(spark, root))


def return_quantiles_of(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5%, 50% and 95% quantiles of each ticker's daily returns.

    The sketch's rank error is at most count / accuracy, one position for series up to
    ``accuracy`` returns.
    """
    r = F.col("daily_return")
    q = F.percentile_approx(r, [0.05, 0.5, 0.95], accuracy)
    return (
        with_returns(bars)
        .where(r.isNotNull())
        .groupBy("ticker")
        .agg(F.count(r).alias("returns"), q.alias("__q"))
        .select(
            "ticker",
            "returns",
            F.col("__q")[0].alias("q05"),
            F.col("__q")[1].alias("q50"),
            F.col("__q")[2].alias("q95"),
        )
    )


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return return_quantiles_of(load_clean_bars(spark, root))


def active_tickers_of(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date and venue: distinct prints and an estimate of distinct tickers.

    Copies of a print are removed first; the distinct-ticker count is a HyperLogLog++ sketch with
    relative standard deviation ``rsd``, merged across partitions.
    """
    prints = trades.select("trade_id", "ticker", "trade_ts", "venue").dropDuplicates(["trade_id"])
    return prints.groupBy(utc_date("trade_ts").alias("date"), "venue").agg(
        F.count(F.lit(1)).alias("prints"),
        F.approx_count_distinct("ticker", rsd).alias("tickers_approx"),
    )


def approx_active_tickers(spark: SparkSession, root: str) -> DataFrame:
    return active_tickers_of(read_table(spark, root, "trades"))


MODEL_INPUTS = [
    "rsi",
    "macd",
    "signal_line",
    "volatility_20",
    "__ret",
    "__band",
    "__trend",
    "__vol_ratio",
]


def direction_training_rows(features: DataFrame) -> DataFrame:
    """Feature rows with model inputs and the label: does the next bar close higher?"""
    w = series()
    nxt = F.lead("close", 1).over(w)
    width = F.col("bollinger_upper") - F.col("bollinger_lower")
    return (
        features.withColumn("__next", nxt)
        .withColumn("__ret", F.try_divide(F.col("close"), shift("close", w)) - F.lit(1.0))
        .withColumn(
            "__band",
            F.when(width > 0, (F.col("close") - F.col("bollinger_lower")) / width),
        )
        .withColumn("__trend", F.try_divide(F.col("sma_20"), F.col("sma_50")) - F.lit(1.0))
        .withColumn("__vol_ratio", F.try_divide(F.col("volume").cast("double"), F.col("vol_ma_20")))
        .withColumn("label", F.when(F.col("__next").isNotNull(), (F.col("__next") > F.col("close")).cast("double")))
    )


def direction_model(
    features: DataFrame, train_end: str = "2025-03-31", score_from: str = "2025-04-01"
) -> DataFrame:
    """Train a logistic regression on rows up to ``train_end`` and score rows from ``score_from``.

    Training is Spark ML's distributed optimiser over all training rows; scoring is a map over
    the recent rows. Returns ticker, date, probability of a higher next close, the prediction and
    the actual outcome where it is known.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # Scaling, training and scoring each read the rows, so they are worked out once.
    rows = direction_training_rows(features).dropna(subset=MODEL_INPUTS).select("ticker", "date", "label", *MODEL_INPUTS)
    checkpoint_root(features.sparkSession)
    rows = rows.checkpoint(eager=True)
    assembler = VectorAssembler(inputCols=MODEL_INPUTS, outputCol="__raw")
    train = assembler.transform(
        rows.where((F.col("date") <= F.to_date(F.lit(train_end))) & F.col("label").isNotNull())
    )
    scaler = StandardScaler(inputCol="__raw", outputCol="features").fit(train)
    model = LogisticRegression(maxIter=50, regParam=0.01, labelCol="label").fit(
        scaler.transform(train)
    )
    recent = scaler.transform(
        assembler.transform(rows.where(F.col("date") >= F.to_date(F.lit(score_from))))
    )
    scored = model.transform(recent)
    return scored.select(
        "ticker",
        "date",
        vector_to_array("probability")[1].alias("probability_up"),
        (F.col("prediction") == 1.0).alias("predicted_up"),
        (F.col("label") == 1.0).alias("actual_up"),
    )


def direction_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predict whether the next bar closes higher from feature rows; score recent rows."""
    return direction_model(load_features(spark, root))


AR_ORDER = 3


def ar_fit_inputs(bars: DataFrame, p: int = AR_ORDER) -> DataFrame:
    """Per ticker, the sums that define the least-squares AR(p) fit of daily returns.

    ``r[t] = c + sum_i phi_i * r[t-i]``. Sums of products are partial aggregates, so each ticker
    contributes a (p+1)x(p+1) system whatever its length.
    """
    w = series()
    df = with_returns(bars)
    lags = [F.lag("daily_return", i).over(w) for i in range(1, p + 1)]
    df = df.select("ticker", "date", "close", "daily_return", *[lags[i].alias(f"__l{i + 1}") for i in range(p)])
    xs = [F.lit(1.0)] + [F.col(f"__l{i + 1}") for i in range(p)]
    y = F.col("daily_return")
    full = df.dropna(subset=["daily_return"] + [f"__l{i + 1}" for i in range(p)])
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(p + 1):
        for j in range(i, p + 1):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(xs[i] * y).alias(f"xy_{i}"))
    return full.groupBy("ticker").agg(*aggs)


def _solve(p: int):
    def solve(frame: pd.DataFrame) -> pd.DataFrame:
        k = p + 1
        a = np.zeros((len(frame), k, k))
        b = np.zeros((len(frame), k))
        for i in range(k):
            b[:, i] = frame[f"xy_{i}"].to_numpy()
            for j in range(i, k):
                v = frame[f"xx_{i}_{j}"].to_numpy()
                a[:, i, j] = v
                a[:, j, i] = v
        coef = np.full((len(frame), k), np.nan)
        ok = np.abs(np.linalg.det(a)) > 1e-300
        if ok.any():
            coef[ok] = np.linalg.solve(a[ok], b[ok][..., None])[..., 0]
        return pd.DataFrame({f"phi_{i}": coef[:, i] for i in range(k)})

    return solve


def ar_forecast_of(bars: DataFrame, p: int = AR_ORDER, horizon: int = 5) -> DataFrame:
    """Fit an AR(p) model of daily returns per ticker and forecast the next closes.

    The normal equations are summed by Spark; each ticker's small system is solved in a vectorised
    Arrow batch (one row per ticker). Forecasts compound the predicted returns from the last close.
    """
    sums = ar_fit_inputs(bars, p).where(F.col("n") > 2 * (p + 1))
    names = [f"xx_{i}_{j}" for i in range(p + 1) for j in range(i, p + 1)] + [
        f"xy_{i}" for i in range(p + 1)
    ]
    schema = ", ".join(f"phi_{i} double" for i in range(p + 1))

    def solve_batches(it):
        f = _solve(p)
        for frame in it:
            yield pd.concat([frame[["ticker", "n"]].reset_index(drop=True), f(frame[names])], axis=1)

    coef = sums.mapInPandas(solve_batches, f"ticker string, n long, {schema}")
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    recent = (
        with_returns(bars)
        .withColumn("__k", F.row_number().over(w))
        .where(F.col("__k") <= p)
        .groupBy("ticker")
        .agg(
            F.max("date").alias("last_date"),
            F.max_by("close", "date").alias("last_close"),
            *[F.max(F.when(F.col("__k") == i + 1, F.col("daily_return"))).alias(f"__r{i + 1}") for i in range(p)],
        )
    )
    df = recent.join(coef, "ticker").where(F.col("phi_0").isNotNull())
    lags = [F.col(f"__r{i + 1}") for i in range(p)]
    close = F.col("last_close")
    steps = []
    for h in range(1, horizon + 1):
        nxt = F.col("phi_0")
        for i in range(p):
            nxt = nxt + F.col(f"phi_{i + 1}") * lags[i]
        close = close * (F.lit(1.0) + nxt)
        steps.append(F.struct(F.lit(h).alias("step"), nxt.alias("predicted_return"), close.alias("forecast_close")))
        lags = [nxt] + lags[:-1]
    return df.select(
        "ticker", "last_date", "last_close", *[F.col(f"phi_{i}") for i in range(p + 1)],
        F.inline(F.array(*steps)),
    )


def arima_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Autoregressive model of each ticker's daily returns, forecasting the next five closes."""
    return ar_forecast_of(load_clean_bars(spark, root))


_RETURNS = f"""
WITH {CLEAN_BARS_CTE}, r AS (
  SELECT *, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret,
         lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS n
  FROM clean
)"""

SHARPE_RATIO_SQL = _RETURNS + """
SELECT ticker, date,
  CASE WHEN count(ret) OVER w = 252 AND stddev_samp(ret) OVER w <> 0
       THEN avg(ret) OVER w / stddev_samp(ret) OVER w * sqrt(252) END AS sharpe_252
FROM r WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)"""

AVERAGE_TRUE_RANGE_SQL = _RETURNS + """
, t AS (
  SELECT ticker, date, n,
    CASE WHEN prev IS NULL THEN high - low
         ELSE greatest(high, prev) - least(low, prev) END AS true_range
  FROM r
)
SELECT ticker, date, true_range,
  CASE WHEN n >= 14 THEN avg(true_range) OVER (PARTITION BY ticker ORDER BY date
       ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS atr_14
FROM t"""

BETA_TO_MARKET_SQL = _RETURNS + """
, m AS (SELECT date, avg(ret) AS mret FROM r WHERE ret IS NOT NULL GROUP BY date),
j AS (SELECT r.*, m.mret FROM r LEFT JOIN m USING (date))
SELECT ticker, date,
  CASE WHEN count(ret) OVER w = 252 AND var_samp(mret) OVER w <> 0
       THEN covar_samp(ret, mret) OVER w / var_samp(mret) OVER w END AS beta_252
FROM j WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)"""

TREND_FORECAST_SQL = f"""
WITH {CLEAN_BARS_CTE}, k AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS k FROM clean
), l AS (SELECT ticker, date, close, CAST(61 - k AS DOUBLE) AS x FROM k WHERE k <= 60),
f AS (
  SELECT ticker, count(*) AS n, max(date) AS last_date, regr_slope(close, x) AS slope,
         regr_intercept(close, x) AS intercept, regr_r2(close, x) AS r2,
         min(close) AS lo, max(close) AS hi
  FROM l GROUP BY ticker
)
SELECT ticker, last_date, slope, intercept, intercept + 65 * slope AS forecast_5,
       CASE WHEN lo <> hi THEN r2 END AS r2
FROM f WHERE n = 60"""
