"""Each job against its reference SQL in DuckDB, over the medium tables and the odd copy."""

import pytest

from candlewick.plans import backfill as PF
from candlewick.plans import backtests as PT
from candlewick.plans import bars as PB
from candlewick.plans import indicators as PI
from candlewick.plans import reports as PR
from tests.compare import assert_same, duck

TK, TD = ["ticker"], ["ticker", "date"]

CASES = {
    "clean_bars": (PB.clean_bars, PB.CLEAN_BARS_REFERENCE_SQL, TD),
    "adjust_prices": (PB.adjust_prices, PB.ADJUST_PRICES_SQL, None),
    "drop_incomplete": (PB.drop_incomplete, PB.DROP_INCOMPLETE_SQL, None),
    "watchlist_tickers": (PB.watchlist_tickers, PB.WATCHLIST_TICKERS_SQL, TK),
    "bars_scan": (PB.bars_scan, PB.BARS_SCAN_SQL, None),
    "daily_bars_from_trades": (PB.daily_bars_from_trades, PB.DAILY_BARS_FROM_TRADES_SQL, TD),
    "union_series": (PB.union_series, PB.UNION_SERIES_SQL, ["source", "ticker", "date"]),
    "restated_bars": (PB.restated_bars, PB.RESTATED_BARS_SQL, TD),
    "ticker_coverage": (PB.ticker_coverage, PB.TICKER_COVERAGE_SQL, TK),
    "stock_features": (PI.stock_features, PI.STOCK_FEATURES_SQL, TD),
    "sma": (PI.sma, PI.SMA_SQL, TD),
    "rolling_std": (PI.rolling_std, PI.ROLLING_STD_SQL, TD),
    "prev_close": (PI.prev_close, PI.PREV_CLOSE_SQL, TD),
    "daily_return": (PI.daily_return, PI.DAILY_RETURN_SQL, TD),
    "volatility_20": (PI.volatility_20, PI.VOLATILITY_20_SQL, TD),
    "gain_loss": (PI.gain_loss, PI.GAIN_LOSS_SQL, TD),
    "rsi_14": (PI.rsi_14, PI.RSI_14_SQL, TD),
    "ema": (PI.ema, PI.EMA_SQL, TD),
    "macd": (PI.macd, PI.MACD_SQL, TD),
    "bollinger_bands": (PI.bollinger_bands, PI.BOLLINGER_BANDS_SQL, TD),
    "volume_ma_20": (PI.volume_ma_20, PI.VOLUME_MA_20_SQL, TD),
    "buy_sell_flags": (PI.buy_sell_flags, PI.BUY_SELL_FLAGS_SQL, TD),
    "golden_death_cross": (PI.golden_death_cross, PI.GOLDEN_DEATH_CROSS_SQL, TD),
    "cross_events": (PR.cross_events, PR.CROSS_EVENTS_SQL, TD),
    "latest_snapshot": (PR.latest_snapshot, PR.LATEST_SNAPSHOT_SQL, TK),
    "signal_summary": (PR.signal_summary, PR.SIGNAL_SUMMARY_SQL, ["ticker", "year"]),
    "signal_forward_returns": (PR.signal_forward_returns, PR.SIGNAL_FORWARD_RETURNS_SQL, ["signal"]),
    "bollinger_breakouts": (PR.bollinger_breakouts, PR.BOLLINGER_BREAKOUTS_SQL, TD),
    "feature_slice": (PR.feature_slice, PR.FEATURE_SLICE_SQL, TD),
    "cross_strategy_backtest": (PT.cross_strategy_backtest, PT.CROSS_STRATEGY_BACKTEST_SQL, ["ticker", "entry_date"]),
    "signal_forward_returns_by_year": (PT.signal_forward_returns_by_year, PT.SIGNAL_FORWARD_RETURNS_BY_YEAR_SQL, ["year", "sector", "signal"]),
    "backfill_requests": (PF.backfill_requests, PF.BACKFILL_REQUESTS_SQL, ["ticker", "from_date"]),
    "lagging_tickers": (PR.lagging_tickers, PR.LAGGING_TICKERS_SQL, TK),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    job, sql, key = CASES[name]
    root = f"{data_dir}/{folder}"
    got = job(spark, root).toPandas()
    want = duck(root, sql)
    assert_same(got, want, key, rel=1e-9, abs_=1e-9)
