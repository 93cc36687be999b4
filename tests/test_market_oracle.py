"""The trade-feed jobs against DuckDB statements of their results."""

import pytest

from crossmark.plans import market as M
from crossmark.plans import market_sql as Q
from tests.compare import assert_same, duck

CASES = [
    ("tick_dedup", M.tick_dedup, Q.TICK_DEDUP_SQL),
    ("tick_quarantine", M.tick_quarantine, Q.TICK_QUARANTINE_SQL),
    ("ohlcv_bars", M.ohlcv_bars, Q.OHLCV_BARS_SQL),
    ("multi_interval_bars", M.multi_interval_bars, Q.MULTI_INTERVAL_BARS_SQL),
    ("signals", M.signals, Q.SIGNALS_SQL),
    ("sma", M.sma, Q.SMA_SQL),
    ("sma_full_window", M.sma_full_window, Q.SMA_FULL_WINDOW_SQL),
    ("crossovers", M.crossovers, Q.CROSSOVERS_SQL),
    ("trend", M.trend, Q.TREND_SQL),
    ("fit_metrics", M.fit_metrics, Q.FIT_METRICS_SQL),
    ("signal_counts", M.signal_counts, Q.SIGNAL_COUNTS_SQL),
    ("daily_signal_counts", M.daily_signal_counts, Q.DAILY_SIGNAL_COUNTS_SQL),
    ("recent_alerts", M.recent_alerts, Q.RECENT_ALERTS_SQL),
    ("latest_alerts", M.latest_alerts, Q.LATEST_ALERTS_SQL),
    ("daily_signals", M.daily_signals, Q.DAILY_SIGNALS_SQL),
    ("lookback_signals", M.lookback_signals, Q.LOOKBACK_SIGNALS_SQL),
    ("lookback_warmup_diff", M.lookback_warmup_diff, Q.LOOKBACK_WARMUP_DIFF_SQL),
    ("multi_period_signals", M.multi_period_signals, Q.MULTI_PERIOD_SIGNALS_SQL),
    ("bar_gaps", M.bar_gaps, Q.BAR_GAPS_SQL),
    ("late_ticks", M.late_ticks, Q.LATE_TICKS_SQL),
    ("approx_heavy_tickers", M.approx_heavy_tickers, Q.APPROX_HEAVY_TICKERS_SQL),
    ("watchlist_members", M.watchlist_members, Q.WATCHLIST_MEMBERS_SQL),
    ("watchlist_unknown_tickers", M.watchlist_unknown_tickers, Q.WATCHLIST_UNKNOWN_TICKERS_SQL),
    ("watchlist_signals", M.watchlist_signals, Q.WATCHLIST_SIGNALS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base, sql))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_watchlist_snapshot_run_matches_sql_and_is_written(spark, request, folder, tmp_path):
    from crossmark.plans import tick_runs as TR
    from crossmark.sources import snapshots as SN

    base = request.getfixturevalue(folder)
    base_path = str(tmp_path / "run")
    got = TR.watchlist_snapshot_run(spark, base, base_path=base_path)
    expected = duck(base, Q.WATCHLIST_SNAPSHOT_RUN_SQL)
    assert_same(got, expected)
    written = SN.read_history(spark, base_path)
    assert written.select("run_ts").distinct().collect()[0][0] is not None
    assert_same(written.drop("run_ts", "snapshot"), expected.assign(
        **{c: expected[c].where(expected[c].notna(), None) for c in ["open", "high", "low", "close", "mms"]}
    ))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_trade_counts_within_ten_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = M.approx_trade_counts(spark, base).toPandas()
    exp = duck(base, Q.APPROX_TRADE_COUNTS_SQL)
    got["day"] = got["day"].astype(str)
    exp["day"] = exp["day"].astype(str)
    merged = exp.merge(got, on=["ticker", "day"], how="outer", suffixes=("_exact", "_est"), indicator=True)
    assert (merged["_merge"] == "both").all()
    rel = (merged["trades_est"] - merged["trades_exact"]).abs() / merged["trades_exact"]
    assert rel.max() <= 0.10
