"""Crossover labels over a stream of finished bars that may be late or corrected.

A micro-batch stores the newest usable delivery of each of its bars and nothing
else. The labelled series is a view over all stored deliveries: readable after
every micro-batch, and revised by late and corrected bars. Repeating a micro-batch
after a stop replaces what it had stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossmark.functions import is_finite, utc_wall
from crossmark.operators import signals as S
from crossmark.schemas import SIGNAL_COLUMNS, SNAPSHOT_SCHEMA
from crossmark.session import list_names, path_exists

_VALUES = ["open", "high", "low", "close", "volume"]
_AGE = ["received_at", "delivery_id"]


def newest(deliveries: DataFrame) -> DataFrame:
    """One row per ticker and bar: its latest delivery with a finite close."""
    latest = F.max_by(F.struct(*_VALUES, *_AGE), F.struct(*_AGE))
    return (
        deliveries.filter(is_finite("close")).groupBy("ticker", "bar_start").agg(latest.alias("v")).select("ticker", "bar_start", "v.*")
    )


def label_newest(deliveries: DataFrame, period: int = 20, keep_side: bool = False) -> DataFrame:
    """The newest version of every delivered bar, labelled."""
    return S.label(newest(deliveries).withColumn("datetime", utc_wall("bar_start")), period, keep_side=keep_side)


class BarSignalSink:
    """``foreachBatch`` handler over bar deliveries; :meth:`signals` reads the labels."""

    def __init__(self, spark: SparkSession, path: str, period: int = 20):
        self.spark, self.path, self.period = spark, path.rstrip("/"), period

    def __call__(self, deliveries: DataFrame, epoch: int) -> None:
        newest(deliveries).write.mode("overwrite").parquet(f"{self.path}/bars/{epoch:012d}")

    def signals(self) -> DataFrame:
        """All bars so far, labelled."""
        stored = [f"{self.path}/bars/{n}" for n in list_names(self.spark, f"{self.path}/bars")]
        stored = [p for p in stored if path_exists(self.spark, f"{p}/_SUCCESS")]
        if not stored:
            return self.spark.createDataFrame([], SNAPSHOT_SCHEMA)
        return label_newest(self.spark.read.parquet(*stored), self.period).select(*SIGNAL_COLUMNS)
