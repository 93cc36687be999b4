"""Jobs that hand out alerts, and one that checks later which of them held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossmark.functions import normalise_ticker, utc_wall, wall_to_utc_instant
from crossmark.operators import bars as B
from crossmark.operators import history as H
from crossmark.operators import signals as S
from crossmark.operators import ticks as TK
from crossmark.plans import fetch_jobs as FJ
from crossmark.schemas import BUY, HOLD, NEUTRO, SELL
from crossmark.session import fresh_dir
from crossmark.sources import tables

#: The length of a bar in minutes; an alert fires when its bar ends.
BAR_MINUTES = 30


def deliver(alerts: DataFrame, entries: DataFrame) -> DataFrame:
    """The alerts each watchlist gets: those on tickers it held at the instant the alert fired.

    Several entries of one list for one ticker give the alert once.
    """
    held = entries.select("list_name", normalise_ticker("ticker").alias("ticker"), "added_at", "removed_at")
    fired = alerts.withColumn("fired_at", wall_to_utc_instant(F.timestamp_add("MINUTE", F.lit(BAR_MINUTES), F.col("datetime"))))
    active = (F.col("added_at") <= F.col("fired_at")) & (F.col("removed_at").isNull() | (F.col("removed_at") > F.col("fired_at")))
    return (
        fired.join(held, "ticker")
        .filter(active)
        .select("list_name", "ticker", "datetime", "fired_at", "status", "close", "mms")
        .dropDuplicates(["list_name", "ticker", "datetime"])
    )


def desk_alerts(spark: SparkSession, base: str, path: str | None = None, period: int = 20) -> DataFrame:
    """BUY and SELL signals of the trade feed, sent to the desks that followed the ticker at that time.

    Each watchlist gets its own folder of CSV files, ``<path>/desks/list_name=<name>``. The
    same rows lie in the table ``<path>/alerts``, which is returned. Only trades in tickers that
    some list ever held are shuffled.
    """
    path = path or fresh_dir(spark, "desk-alerts")
    entries = tables.watchlist_entries(spark, base)
    followed = entries.select(normalise_ticker("ticker").alias("ticker"))
    trades = TK.clean_trades(TK.versions_of_tickers(tables.ticks(spark, base), followed))
    alerts = S.crossovers(S.label(B.to_bars(B.select_tickers(trades, followed)), period))
    deliver(alerts, entries).write.mode("overwrite").parquet(f"{path}/alerts")
    sent = spark.read.parquet(f"{path}/alerts")
    # ranges of list and ticker: few files per list, and a long list is written by several tasks
    (
        sent.repartitionByRange("list_name", "ticker")
        .sortWithinPartitions("list_name", "ticker", "datetime")
        .write.mode("overwrite")
        .partitionBy("list_name")
        .option("header", True)
        .csv(f"{path}/desks")
    )
    return sent


def published(bars: DataFrame, period: int = 20) -> DataFrame:
    """Each run's alerts: the last row of a ticker in a run, if it is a BUY or SELL."""
    labelled = S.label(bars, period, keys=("run_id", "ticker"), order=FJ.RUN_ORDER)
    # the window of the labels, so it needs no further sort
    in_run = Window.partitionBy("run_id", "ticker").orderBy(*[F.col(c).asc_nulls_last() for c in FJ.RUN_ORDER])
    last = labelled.withColumn("_last", F.lead(F.lit(1)).over(in_run).isNull()).filter("_last")
    return last.filter(F.col("status").isin(BUY, SELL))


def alert_confirmation(spark: SparkSession, base: str, path: str | None = None, period: int = 20) -> DataFrame:
    """Every published alert next to the label its bar has in the finished, corrected series.

    ``forming`` tells whether the bar was still open when it was fetched. Alerts on bars
    without a time can't be checked and keep null there. The payloads are parsed once, into ``<path>/bars``.
    """
    path = path or fresh_dir(spark, "alert-confirmation")
    FJ.clean_bars(spark, base).write.mode("overwrite").parquet(f"{path}/bars")
    bars = spark.read.parquet(f"{path}/bars")
    final = S.label(H.newest_bars(bars), period).select(
        "ticker",
        "datetime",
        F.when(F.col("status") == NEUTRO, HOLD).otherwise(F.col("status")).alias("final_status"),
        F.col("close").alias("final_close"),
    )
    end = F.timestamp_add("MINUTE", F.lit(BAR_MINUTES), F.col("datetime"))
    return (
        published(bars, period)
        .withColumn("forming", end > utc_wall("fetched_at"))
        .join(final, ["ticker", "datetime"], "left")
        .select(
            "run_id", "ticker", "datetime", "status", "close", "forming", "final_status", "final_close",
            (F.col("final_status") == F.col("status")).alias("held"),
        )
    )
