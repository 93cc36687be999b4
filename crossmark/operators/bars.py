"""Bar building and bar selection.

Bars are epoch-aligned buckets ``[start, start + interval)`` labelled by their
start as a zone-less UTC wall time; empty buckets give no row. Open and close
are the first and last trade by ``(ts, trade_id)``. The aggregation is by
``(ticker, bucket)``: Spark computes partial aggregates map-side, so a hot
ticker costs one partial row per bucket per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossmark.functions import bucket_start, normalise_ticker, utc_instant, utc_wall_literal, wall_to_utc_instant
from crossmark.schemas import BAR_COLUMNS


def _ohlcv_aggs(order: Column) -> list[Column]:
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").cast("long").alias("volume"),
    ]


def _trade_order() -> Column:
    """One number that orders trades by ``(ts, trade_id)``, which a hash aggregate can hold."""
    micros = F.unix_micros("ts").cast("decimal(17,0)")
    return micros * F.lit(Decimal(10**20)) + F.col("trade_id").cast("decimal(20,0)")


def to_bars(trades: DataFrame, minutes: int = 30) -> DataFrame:
    """OHLCV bars of ``minutes`` from valid trades ``(ticker, ts, trade_id, price, size)``."""
    order = _trade_order()
    return (
        trades.groupBy("ticker", bucket_start("ts", minutes).alias("datetime"))
        .agg(*_ohlcv_aggs(order))
        .select(*BAR_COLUMNS)
    )


def bar_states(trades: DataFrame, minutes: int) -> DataFrame:
    """Bars of ``minutes`` that can be merged into longer ones: they also keep the order of their first and last trade."""
    order = _trade_order()
    return trades.groupBy("ticker", bucket_start("ts", minutes).alias("datetime")).agg(
        *_ohlcv_aggs(order), F.min(order).alias("first_order"), F.max(order).alias("last_order")
    )


def merge_states(states: DataFrame, *keys: str) -> DataFrame:
    """One bar for each of ``keys`` from the states of shorter bars."""
    return states.groupBy(*keys).agg(
        F.min_by("open", "first_order").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last_order").alias("close"),
        F.sum("volume").cast("long").alias("volume"),
    )


def to_multi_interval_bars(trades: DataFrame, intervals: Sequence[int] = (30, 60, 1440)) -> DataFrame:
    """Bars of several sizes, tagged with ``interval_minutes``.

    Each trade is aggregated once, into bars of the longest size that all
    ``intervals`` are made of; only those few bars are merged once per interval.
    """
    sizes = F.explode(F.array(*[F.lit(int(m)) for m in intervals])).alias("interval_minutes")
    states = bar_states(trades, math.gcd(*intervals)).select("*", sizes)
    start = bucket_start(wall_to_utc_instant("datetime"), F.col("interval_minutes"))
    merged = merge_states(states.withColumn("datetime", start), "interval_minutes", "ticker", "datetime")
    return merged.select("interval_minutes", *BAR_COLUMNS)


def lookback(bars: DataFrame, as_of: dt.datetime, days: int = 5, column: str = "datetime") -> DataFrame:
    """Bars with ``as_of - days x 24 h <= datetime < as_of`` (zone-less UTC)."""
    return bars.filter(in_lookback(as_of, days, column))


def in_lookback(as_of: dt.datetime, days: int = 5, column: str = "datetime") -> Column:
    """The :func:`lookback` condition as a column, for use inside other plans."""
    c = F.col(column)
    return (c >= utc_wall_literal(as_of - dt.timedelta(days=days))) & (c < utc_wall_literal(as_of))


def select_tickers(bars: DataFrame, tickers: Iterable[str] | DataFrame) -> DataFrame:
    """Keep the bars of the given tickers: a list, or a one-column ``ticker`` table.

    A table is applied as a left-semi join; adaptive execution turns it into a
    broadcast join at run time when the measured ticker table is small, and
    keeps a shuffle join otherwise.
    """
    if isinstance(tickers, DataFrame):
        return bars.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    return bars.filter(F.col("ticker").isin(list(tickers)))


def watchlist_members(entries: DataFrame, at: dt.datetime) -> DataFrame:
    """Tickers each list holds at instant ``at``, normalised from what users typed.

    An entry is active when ``added_at <= at`` and it was not removed by then.
    One row per ``(list_name, ticker)``: ``since`` is the earliest active
    ``added_at`` and ``entries`` the number of active entries.
    """
    at_col = utc_instant(at)
    active = entries.filter(
        (F.col("added_at") <= at_col) & (F.col("removed_at").isNull() | (F.col("removed_at") > at_col))
    )
    return (
        active.groupBy("list_name", normalise_ticker("ticker").alias("ticker"))
        .agg(F.min("added_at").alias("since"), F.count(F.lit(1)).cast("int").alias("entries"))
    )


def bar_gaps(bars: DataFrame, minutes: int = 30) -> DataFrame:
    """Holes inside a trading day: consecutive same-day bars more than one bucket apart.

    ``missing`` counts the buckets strictly between the two bar starts.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("ticker").orderBy("datetime")
    nxt = bars.select("ticker", "datetime").withColumn("to_datetime", F.lead("datetime").over(w))
    step = F.timestamp_diff("MINUTE", F.col("datetime"), F.col("to_datetime"))
    return nxt.filter(
        F.col("to_datetime").isNotNull()
        & (F.to_date("datetime") == F.to_date("to_datetime"))
        & (step > minutes)
    ).select(
        "ticker",
        F.col("datetime").alias("from_datetime"),
        "to_datetime",
        (F.floor(step / minutes) - 1).cast("int").alias("missing"),
    )
