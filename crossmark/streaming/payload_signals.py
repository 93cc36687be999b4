"""Crossover labels computed incrementally as quote payloads arrive.

Micro-batches only store the clean bars they bring. When the available input has
been read, the new bars take effect in the order of their payloads
``(fetched_at, payload_id)``, whatever files and micro-batches they came in: a
bar is accepted when it is later than every bar before it of its ticker, so
overlapping refetches, repeats and revisions are ignored. Accepted bars are
labelled and appended once, as BUY, SELL or HOLD; a reader marks a ticker's last
row NEUTRO.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossmark.schemas import HOLD, NEUTRO
from crossmark.session import list_names, write_text
from crossmark.sources import payloads as P
from crossmark.streaming.appended import AppendedSignals


class PayloadSignalSink:
    """``foreachBatch`` handler that stores bars, and :meth:`settle`, which labels them.

    ``staged/epoch=<n>`` holds the bars of micro-batch ``n``, ``marks`` names the
    finished micro-batches, and ``settled`` those whose bars have taken effect.
    """

    def __init__(self, spark: SparkSession, path: str, period: int):
        self.spark, self.path = spark, path.rstrip("/")
        self.signals = AppendedSignals(spark, path, period)

    def _numbers(self, folder: str) -> list[int]:
        return sorted(int(n) for n in list_names(self.spark, f"{self.path}/{folder}") if n.isdigit())

    def __call__(self, payloads: DataFrame, epoch: int) -> None:
        payload_bars(payloads).write.mode("overwrite").parquet(f"{self.path}/staged/epoch={epoch}")
        write_text(self.spark, f"{self.path}/marks/{epoch:012d}", "")

    def settle(self) -> None:
        """Let all stored bars take effect that haven't yet; doing it again changes nothing."""
        settled = max(self._numbers("settled"), default=-1)
        fresh = [n for n in self._numbers("marks") if n > settled]
        if not fresh:
            return
        last = fresh[-1]
        bars = self.spark.read.parquet(*(f"{self.path}/staged/epoch={n}" for n in fresh))
        known = self.signals.tail(last).groupBy("ticker").agg(F.max("datetime").alias("_known"))
        in_turn = Window.partitionBy("ticker").orderBy("fetched_at", "payload_id", "datetime", "pos")
        before = F.max("datetime").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
        accepted = (
            bars.withColumn("_before", before)
            .join(known, "ticker", "left")
            .filter(F.coalesce(F.col("datetime") > F.greatest("_before", "_known"), F.lit(True)))
        )
        self.signals.append(accepted, last)
        write_text(self.spark, f"{self.path}/settled/{last:012d}", "")


def payload_bars(payloads: DataFrame) -> DataFrame:
    """Clean bars with a time (parse, skip, flatten, drop bad closes)."""
    return P.clean(P.flatten(P.classify(payloads))).filter(F.col("datetime").isNotNull())


def with_last_marked(signals: DataFrame) -> DataFrame:
    """Read an appended signal table with each ticker's last row shown as NEUTRO.

    The appended HOLD of the last row becomes NEUTRO; a BUY or SELL stays.
    """
    w = Window.partitionBy("ticker").orderBy("datetime")
    last = F.lead(F.lit(1)).over(w).isNull()
    status = F.when(last & (F.col("status") == HOLD), F.lit(NEUTRO)).otherwise(F.col("status"))
    return signals.withColumn("status", status)
