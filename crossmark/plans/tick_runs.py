"""Snapshot jobs fed by the trade feed: the hourly job on a market-wide table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossmark.functions import run_stamp, utc_instant
from crossmark.operators import bars as B
from crossmark.operators import signals as S
from crossmark.operators import ticks as TK
from crossmark.plans import market as M
from crossmark.session import fresh_dir
from crossmark.sources import snapshots as SN
from crossmark.sources import tables

#: Default time of a run that writes a snapshot of the trade-feed signals (UTC).
DEFAULT_RUN_TS = dt.datetime(2026, 3, 27, 21, 0, 0)
#: Default time of the watchlist run (UTC).
DEFAULT_WATCH_AS_OF = dt.datetime(2026, 3, 20, 17, 0, 0)


def _stamp(spark: SparkSession, at: dt.datetime, zone: str) -> str:
    return spark.range(1).select(run_stamp(utc_instant(at), zone)).first()[0]


def snapshot_roundtrip(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the signals as a CSV snapshot and read them back under the declared schema."""
    if path is None:
        path = fresh_dir(spark, "roundtrip")
    SN.write_snapshot(M.signals(spark, base), path)
    return SN.read_snapshot(spark, path)


def tick_snapshot_run(
    spark: SparkSession,
    base: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    base_path: str | None = None,
    prefix: str = SN.DEFAULT_PREFIX,
    zone: str = SN.DEFAULT_ZONE,
    period: int = 20,
) -> DataFrame:
    """From raw trades to a written snapshot named by ``run_ts``; returns it read back."""
    if base_path is None:
        base_path = fresh_dir(spark, "tick-run")
    path = f"{base_path}/{prefix}{_stamp(spark, run_ts, zone)}"
    SN.write_snapshot(M.signals(spark, base, period), path)
    return SN.read_snapshot(spark, path)


def watchlist_snapshot_run(
    spark: SparkSession,
    base: str,
    list_name: str | None = None,
    as_of: dt.datetime = DEFAULT_WATCH_AS_OF,
    tickers: Iterable[str] | None = None,
    interval: int = 30,
    days: int = 5,
    period: int = 20,
    base_path: str | None = None,
    prefix: str = SN.DEFAULT_PREFIX,
    zone: str = SN.DEFAULT_ZONE,
) -> DataFrame:
    """The hourly job on a market-wide feed, as it would have run at ``as_of``.

    Tickers are the watchlist's members at ``as_of`` (or ``tickers`` when
    given). Only trades received before ``as_of`` count, so the bar holding
    ``as_of`` has what had arrived. Bars of the ``days`` before ``as_of`` are
    labelled and written as a snapshot stamped with ``as_of``.
    """
    if base_path is None:
        base_path = fresh_dir(spark, "watchlist-run")
    if tickers is None:
        if list_name is None:
            list_name = M.first_list_name(spark, base)
        selection = B.watchlist_members(
            tables.watchlist_entries(spark, base).filter(F.col("list_name") == list_name), as_of
        )
    else:
        selection = list(tickers)
    arrived = tables.ticks(spark, base).filter(F.col("received_at") < utc_instant(as_of))
    trades = B.select_tickers(TK.clean_trades(TK.versions_of_tickers(arrived, selection)), selection)
    bars = B.lookback(B.to_bars(trades, interval), as_of, days)
    labelled = S.label(bars, period)
    path = f"{base_path}/{prefix}{_stamp(spark, as_of, zone)}"
    SN.write_snapshot(labelled, path)
    return SN.read_snapshot(spark, path)
