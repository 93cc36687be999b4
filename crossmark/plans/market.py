"""Jobs over the exchange's trade feed: bars, signals and their reports.

The common chain is ``ticks -> latest version per trade -> valid trades ->
30-minute bars -> crossover labels``. Three shuffles: by ``trade_id`` (even
keys), by ``(ticker, bucket)`` after map-side partial aggregation, and by
``ticker`` for the windows, whose partitions hold one bar per bucket.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossmark.functions import bucket_start, epoch_ntz, utc_wall
from crossmark.operators import backtest as BT
from crossmark.operators import bars as B
from crossmark.operators import reports as R
from crossmark.operators import signals as S
from crossmark.operators import ticks as TK
from crossmark.session import fresh_dir
from crossmark.sources import tables
from crossmark.streaming import bar_signals as BS

#: Default cut-off of the lookback jobs (zone-less UTC).
DEFAULT_AS_OF = dt.datetime(2026, 3, 20, 0, 0, 0)
#: Default instant at which watchlists are read (UTC).
DEFAULT_WATCH_AT = dt.datetime(2026, 3, 27, 23, 59, 59)


def tick_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per trade: its latest version, with the number of rows it had."""
    return TK.latest_versions(tables.ticks(spark, base))


def tick_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Trades whose valid version cannot enter a bar, with the reason."""
    return TK.quarantine(TK.latest_versions(tables.ticks(spark, base)))


def ohlcv_bars(spark: SparkSession, base: str, minutes: int = 30) -> DataFrame:
    """OHLCV bars per ticker from corrected, valid trades."""
    return B.to_bars(TK.clean_trades(tables.ticks(spark, base)), minutes)


def multi_interval_bars(spark: SparkSession, base: str, intervals=(30, 60, 1440)) -> DataFrame:
    """Bars of 30 minutes, one hour and one day; each trade is aggregated once."""
    return B.to_multi_interval_bars(TK.clean_trades(tables.ticks(spark, base)), intervals)


def signals(spark: SparkSession, base: str, period: int = 20, min_periods: int = 1) -> DataFrame:
    """Every 30-minute bar of every ticker with its moving average and status."""
    return S.label(ohlcv_bars(spark, base), period, min_periods)


def sma(spark: SparkSession, base: str, period: int = 20) -> DataFrame:
    """The moving average of the close for every bar."""
    return S.sma(ohlcv_bars(spark, base), period)


def sma_full_window(spark: SparkSession, base: str, period: int = 20) -> DataFrame:
    """The variant that needs a full window: no average and no cross while warming up."""
    return S.label(ohlcv_bars(spark, base), period, min_periods=period).select(
        "ticker", "datetime", "close", "mms", "status"
    )


def crossovers(spark: SparkSession, base: str) -> DataFrame:
    """Only the crossing bars, labelled over the whole series."""
    return S.crossovers(signals(spark, base))


def lookback_signals(
    spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 5
) -> DataFrame:
    """Signals over the bars of the ``days`` before ``as_of`` only, warm-up included."""
    return S.label(B.lookback(ohlcv_bars(spark, base), as_of, days))


def lookback_warmup_diff(
    spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 5
) -> DataFrame:
    """Bars whose mean or label differ only because the lookback cut their history.

    Both labellings come from one shuffle: the full series is labelled by
    ``ticker``, and the kept bars again by ``(ticker, kept)``, which the same
    hash partitioning by ticker already satisfies. No join is needed.
    """
    full = S.label(ohlcv_bars(spark, base), keep_exact=True).withColumnsRenamed(
        {"mms": "mms_full", "status": "status_full", S.SUM_COL: "_s_full", S.COUNT_COL: "_n_full"}
    )
    kept = full.withColumn("_kept", B.in_lookback(as_of, days))
    both = S.label(kept, keys=("ticker", "_kept"), keep_exact=True).filter(F.col("_kept"))
    differs = (F.col("status") != F.col("status_full")) | (
        F.col(S.SUM_COL) * F.col("_n_full") != F.col("_s_full") * F.col(S.COUNT_COL)
    )
    return both.filter(differs).select(
        "ticker",
        "datetime",
        F.col("mms").alias("mms_lookback"),
        "mms_full",
        F.col("status").alias("status_lookback"),
        "status_full",
    )


def multi_period_signals(spark: SparkSession, base: str, periods=(10, 20, 50)) -> DataFrame:
    """The rule for 10, 20 and 50-bar averages at once."""
    return S.multi_period(ohlcv_bars(spark, base), periods)


def crossover_backtest(spark: SparkSession, base: str, path: str | None = None, periods=(10, 20, 50)) -> DataFrame:
    """What buying on BUY and selling on SELL earned per ticker and average length.

    The trades themselves are written to ``<path>/trades``.
    """
    path = path or fresh_dir(spark, "backtest")
    BT.with_trades(multi_period_signals(spark, base, periods)).write.mode("overwrite").parquet(f"{path}/series")
    found = spark.read.parquet(f"{path}/series")
    found.filter("opens").drop("opens", "first", "final_close").write.mode("overwrite").parquet(f"{path}/trades")
    return BT.summary(found)


def walk_forward_backtest(spark: SparkSession, base: str, periods=(10, 20, 50)) -> DataFrame:
    """Each ticker's growth per week with the average length that earned most in its week before."""
    return BT.walk_forward(multi_period_signals(spark, base, periods))


def portfolio_backtest(spark: SparkSession, base: str, period: int = 20) -> DataFrame:
    """The daily worth of a portfolio that trades every ticker's signals, against holding everything."""
    return BT.portfolio(signals(spark, base, period))


def market_breadth(spark: SparkSession, base: str, period: int = 20) -> DataFrame:
    """How much of the market trades above its own average at each half hour, from the feed of finished bars."""
    return R.breadth(BS.label_newest(tables.read_table(spark, base, "bar_feed"), period, keep_side=True))


def daily_signals(spark: SparkSession, base: str, period: int = 20) -> DataFrame:
    """The rule on daily bars: a 20-trading-day average of the daily close."""
    return S.label(ohlcv_bars(spark, base, minutes=1440), period)


def latest_alerts(spark: SparkSession, base: str, period: int = 20) -> DataFrame:
    """Each ticker's last bar with status, close, two-decimal mean and period."""
    return R.latest_alerts(S.label(ohlcv_bars(spark, base), period, keep_exact=True), period)


def trend(spark: SparkSession, base: str) -> DataFrame:
    """Price against its moving average over time."""
    return R.trend(signals(spark, base))


def fit_metrics(spark: SparkSession, base: str) -> DataFrame:
    """MAE and RMSE of close against its moving average per ticker."""
    return R.fit_metrics(signals(spark, base))


def recent_alerts(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The last ``k`` BUY or SELL signals of each ticker."""
    return R.recent_alerts(signals(spark, base), k)


def signal_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bars of each ticker per status."""
    return R.signal_counts(signals(spark, base))


def daily_signal_counts(spark: SparkSession, base: str) -> DataFrame:
    """BUY and SELL signals per ticker and trading day."""
    return R.daily_signal_counts(signals(spark, base))


def bar_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Missing 30-minute buckets inside each ticker's trading days."""
    return B.bar_gaps(ohlcv_bars(spark, base))


def late_ticks(spark: SparkSession, base: str, lateness: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Prints that arrived more than ``lateness`` after their 30-minute bar closed.

    Exact repeats are reported once; corrections are rows of their own.
    """
    t = tables.ticks(spark, base).select(*TK.TICK_COLUMNS).distinct()
    start = bucket_start("ts", 30)
    end_us = F.timestamp_diff("MICROSECOND", epoch_ntz(), start) + F.lit(
        30 * 60 * 1_000_000
    )
    delay_us = F.unix_micros("received_at") - end_us
    return t.select(
        "trade_id",
        "ticker",
        "ts",
        "received_at",
        start.alias("bar_start"),
        F.floor(delay_us / 1_000_000).cast("long").alias("delay_seconds"),
        delay_us.alias("_delay_us"),
    ).filter(F.col("_delay_us") >= int(lateness.total_seconds() * 1_000_000)).drop("_delay_us")


def approx_trade_counts(spark: SparkSession, base: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct trades per ticker and UTC day (HyperLogLog++ sketches).

    Each task builds a fixed-size sketch per group, so the shuffle carries
    sketches, not trade ids.
    """
    t = tables.ticks(spark, base)
    return t.groupBy("ticker", F.to_date(utc_wall("ts")).alias("day")).agg(
        F.approx_count_distinct("trade_id", rsd).cast("double").alias("trades")
    )


def approx_heavy_tickers(spark: SparkSession, base: str, min_share: float = 0.05) -> DataFrame:
    """Tickers holding at least ``min_share`` of all rows, with their exact share.

    Row counts per ticker are combined map-side, so the shuffle carries one
    row per ticker per task. The table's row count is one scalar, which a
    Parquet scan answers from its file footers; it is applied as a literal,
    so the per-ticker table is never gathered into one task, however many
    tickers the feed holds.
    """
    ticks = tables.ticks(spark, base)
    total = ticks.count()
    counts = ticks.groupBy("ticker").agg(F.count(F.lit(1)).alias("_rows"))
    if total == 0:
        return counts.select("ticker", F.lit(None).cast("double").alias("share")).limit(0)
    share = F.col("_rows") / F.lit(total)
    return counts.select("ticker", share.alias("share")).filter(F.col("share") >= min_share)


def watchlist_members(spark: SparkSession, base: str, at: dt.datetime = DEFAULT_WATCH_AT) -> DataFrame:
    """The tickers each list holds at ``at``."""
    return B.watchlist_members(tables.watchlist_entries(spark, base), at)


def first_list_name(spark: SparkSession, base: str) -> str:
    """The alphabetically first watchlist name (a one-value aggregate)."""
    row = tables.watchlist_entries(spark, base).agg(F.min("list_name")).first()
    return row[0]


def watchlist_signals(
    spark: SparkSession, base: str, list_name: str | None = None, at: dt.datetime = DEFAULT_WATCH_AT
) -> DataFrame:
    """Signals for the tickers a watchlist follows at ``at``.

    Only trades with a print of a listed ticker are shuffled. The selection is
    applied again to their valid versions, before bars and windows.
    """
    if list_name is None:
        list_name = first_list_name(spark, base)
    members = B.watchlist_members(
        tables.watchlist_entries(spark, base).filter(F.col("list_name") == list_name), at
    )
    prints = TK.versions_of_tickers(tables.ticks(spark, base), members)
    trades = B.select_tickers(TK.clean_trades(prints), members)
    return S.label(B.to_bars(trades))


def watchlist_unknown_tickers(spark: SparkSession, base: str) -> DataFrame:
    """Watchlist tickers that match no traded and no fetched ticker."""
    from crossmark.functions import normalise_ticker

    entries = tables.watchlist_entries(spark, base).select(
        "list_name", normalise_ticker("ticker").alias("ticker")
    )
    known = (
        tables.ticks(spark, base).select("ticker").distinct()
        .unionByName(tables.quote_payloads(spark, base).select("ticker").distinct())
    )
    return (
        entries.join(known, "ticker", "left_anti")
        .groupBy("list_name", "ticker")
        .agg(F.count(F.lit(1)).cast("int").alias("entries"))
    )


def signal_outcomes(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """How far the close moved ``k`` bars after each BUY or SELL, as a share of the signal's close.

    The later bar's columns are null where fewer than ``k`` bars follow.
    """
    w = Window.partitionBy("ticker").orderBy("datetime")
    rows = signals(spark, base).select(
        "ticker",
        "datetime",
        "status",
        "close",
        F.lead("datetime", k).over(w).alias("later_datetime"),
        F.lead("close", k).over(w).alias("later_close"),
    )
    change = (F.col("later_close") - F.col("close")) / F.col("close")
    return rows.filter(F.col("status").isin("BUY", "SELL")).withColumn("change", change)
