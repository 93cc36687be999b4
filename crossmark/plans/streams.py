"""Streaming jobs over the stored tables, read as file streams and run to completion.

Each job reads its table as a stream (``availableNow``), keeps its checkpoint
and output under a fresh folder in the shared checkpoint directory, and
returns the output table. Restarting a job with the same folders resumes
from its checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossmark.schemas import BAR_SCHEMA
from crossmark.session import fresh_dir, is_dir, path_exists
from crossmark.sources import quote_source as QS
from crossmark.sources import tables
from crossmark.streaming import alert_notices as AN
from crossmark.streaming import payload_signals as PS
from crossmark.streaming.bar_signals import BarSignalSink
from crossmark.streaming import tick_bars as TB


def table_stream(spark: SparkSession, base: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the files of table ``name`` under ``base``, oldest first.

    A table stored as a folder of part files is streamed from that folder, so
    part files added later arrive as new micro-batches; a table stored as one
    file is picked out of ``base`` by its name.
    """
    schema = tables.read_table(spark, base, name).schema
    path = f"{base.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def run_payload_stream(payloads: DataFrame, path: str, period: int = 20) -> DataFrame:
    """Run the payload signal stream over ``payloads`` until the input is consumed.

    Output is appended to a table under ``path``, with the checkpoint in
    ``<path>/checkpoint``; running again with the same ``path`` resumes.
    Returns the output table.
    """
    sink = PS.PayloadSignalSink(payloads.sparkSession, path, period)
    query = (
        payloads.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    sink.settle()
    return sink.signals.read()


def stream_payload_signals(
    spark: SparkSession, base: str, path: str | None = None, period: int = 20
) -> DataFrame:
    """Label payload bars incrementally; the appended output table read back."""
    path = path or fresh_dir(spark, "payload-stream")
    return run_payload_stream(table_stream(spark, base, "quote_payloads"), path, period)


#: Micro-batches in which a backlog of trade files is read, at most. Each one has a fixed cost and lists what the ones before
#: it staged, so one for every file would let the time grow with the square of the number of files.
BACKLOG_BATCHES = 8


def run_stored_ticks(
    spark: SparkSession, base: str, path: str, lateness: dt.timedelta | None, period: int | None = None
) -> TB.TickBarSink:
    """Stream the stored trade feed; bars, and labels if there is a ``period``, grow with each micro-batch of files."""
    file = F.col("_metadata.file_path").alias(TB.Backlog.FILE)
    backlog = TB.Backlog(tables.read_table(spark, base, "ticks").select("received_at", file))
    prints = table_stream(spark, base, "ticks", -(-len(backlog.first) // BACKLOG_BATCHES) or 1).select("*", file)
    return TB.run_tick_stream(prints, f"{path}/out", f"{path}/checkpoint", lateness, period, backlog=backlog)


def stream_tick_bars(
    spark: SparkSession, base: str, path: str | None = None, lateness: dt.timedelta | None = dt.timedelta(hours=1)
) -> DataFrame:
    """Final 30-minute bars from the trade feed as a stream; late prints left out."""
    bars = run_stored_ticks(spark, base, path or fresh_dir(spark, "tick-stream"), lateness).bars()
    return spark.createDataFrame([], BAR_SCHEMA) if bars is None else bars


def stream_tick_signals(
    spark: SparkSession,
    base: str,
    path: str | None = None,
    lateness: dt.timedelta | None = dt.timedelta(hours=1),
    period: int = 20,
) -> DataFrame:
    """Labels of each final bar of the trade stream, appended as bars close."""
    return run_stored_ticks(spark, base, path or fresh_dir(spark, "tick-signal-stream"), lateness, period).signals()


def run_bar_stream(deliveries: DataFrame, path: str, period: int = 20) -> DataFrame:
    """Read all available bar deliveries into the store under ``path``; returns the labels."""
    sink = BarSignalSink(deliveries.sparkSession, path, period)
    query = (
        deliveries.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink.signals()


def stream_bar_signals(spark: SparkSession, base: str, path: str | None = None, period: int = 20) -> DataFrame:
    """Labels over a feed of finished bars, revised by late and corrected ones."""
    return run_bar_stream(table_stream(spark, base, "bar_feed"), path or fresh_dir(spark, "bar-stream"), period)


def run_alert_notices(spark: SparkSession, polls: str, path: str, period: int = 20) -> DataFrame:
    """Follow the recorded ``polls`` as far as they go; returns all notices so far, which lie in ``<path>/notices``."""
    QS.install(spark)
    notices = AN.alert_notices(spark.readStream.format("quotes").option("recorded", polls).load(), period)
    query = (
        notices.writeStream.format("parquet")
        .option("path", f"{path}/notices")
        .option("checkpointLocation", f"{path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(notices.schema).parquet(f"{path}/notices")


def live_alerts(spark: SparkSession, base: str, path: str | None = None, period: int = 20) -> DataFrame:
    """Notices of every alert that a polled quote raises, changes or withdraws, from the stored payloads as answers."""
    path = path or fresh_dir(spark, "live-alerts")
    if not path_exists(spark, f"{path}/polls/{1:09d}/_SUCCESS"):
        QS.record_poll(tables.quote_payloads(spark, base), f"{path}/polls", 1)
    return run_alert_notices(spark, f"{path}/polls", path, period)
