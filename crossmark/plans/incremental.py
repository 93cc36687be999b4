"""Restartable incremental jobs: raw payload store, CSV ingest, tick and bar upserts,
and the bar history merged run by run.

Each job works in batches, records its progress when a batch is complete,
and can be stopped and restarted at any point: a repeated batch gives the same
rows again. Batch boundaries lie on a fixed time grid (``batch`` wide), so they
are found with one aggregate and no listing of the data on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossmark.functions import bucket_start, utc_instant
from crossmark.operators import bars as B
from crossmark.operators import signals as S
from crossmark.operators import ticks as TK
from crossmark.plans import fetch_jobs as FJ
from crossmark.plans.market import DEFAULT_AS_OF
from crossmark.schemas import BAR_COLUMNS, SIGNAL_COLUMNS
from crossmark.session import fresh_dir, path_exists
from crossmark.sources import csv_files as C
from crossmark.sources import payloads as P
from crossmark.sources import tables
from crossmark.sources.keyed_table import KeyedTable
from crossmark.sources.merged_table import MergedTable

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _grid_end(t: dt.datetime, width: dt.timedelta) -> dt.datetime:
    """The end of the grid cell of ``width`` holding instant ``t``."""
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    cells = (t - _EPOCH) // width
    return _EPOCH + (cells + 1) * width


def _earliest(df: DataFrame, column: str) -> dt.datetime | None:
    row = df.agg(F.min(F.unix_micros(column)).alias("m")).first()
    if row["m"] is None:
        return None
    return _EPOCH + dt.timedelta(microseconds=row["m"])


# --- raw payload store ---------------------------------------------------------------


def raw_payload_ingest(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Store each fetched payload once with its parse outcome; reruns add nothing.

    Payloads already in the table are left out with an anti join on
    ``payload_id`` before the append, so rerunning or restarting the ingest
    never adds a second row for a payload. Errors are stored with access
    tokens masked.
    """
    if table_path is None:
        table_path = fresh_dir(spark, "raw-payloads")
    records = P.raw_record(P.classify(tables.quote_payloads(spark, base)))
    if path_exists(spark, table_path):
        # with a declared schema, a folder that a stopped first write left empty reads as no rows
        stored = spark.read.schema(records.schema).parquet(table_path).select("payload_id")
        records = records.join(stored, "payload_id", "left_anti").select(records.columns)
    records.write.mode("append").parquet(table_path)
    return spark.read.schema(records.schema).parquet(table_path)


# --- CSV ingest ----------------------------------------------------------------------


class DoneList:
    """The ids that a job has finished, kept in a table of their own with their batch number.

    Progress by id, not by time, lets rows that turn up late with an older time in.
    """

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.spark, self.path, self.column = spark, f"{path}/done", column

    def _rows(self) -> DataFrame:
        schema = f"{self.column} long, batch int"
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def pending(self, df: DataFrame) -> DataFrame:
        return df.join(self._rows(), self.column, "left_anti").select(df.columns)

    def last_batch(self) -> int:
        return self._rows().agg(F.max("batch")).first()[0] or 0

    def add(self, ids: DataFrame, batch: int) -> None:
        """Record ``ids``, the last step of a batch."""
        ids.select(self.column).write.mode("overwrite").parquet(f"{self.path}/batch={batch}")


def csv_incremental_ingest(
    spark: SparkSession,
    base: str,
    table_path: str | None = None,
    batch: dt.timedelta = dt.timedelta(days=7),
) -> DataFrame:
    """Ingest uploaded CSV files in batches, oldest upload first.

    Each batch writes its good lines to ``bars`` and its rejected lines to
    ``quarantine``, both partitioned by batch number, and then records the ids
    of its files. A restarted batch overwrites its own partition, so every file
    lands exactly once, also one that turns up late with an older upload time.
    Returns the bar table.
    """
    if table_path is None:
        table_path = fresh_dir(spark, "csv-ingest")
    done = DoneList(spark, table_path, "file_id")
    files = tables.bar_csv_files(spark, base)
    n = done.last_batch()
    while True:
        pending = done.pending(files)
        start = _earliest(pending, "uploaded_at")
        if start is None:
            break
        n += 1
        chunk = pending.filter(F.col("uploaded_at") < utc_instant(_grid_end(start, batch)))
        parsed = C.parse(chunk)
        for name, rows in (("bars", C.good_bars(parsed)), ("quarantine", C.quarantine(parsed))):
            rows.write.mode("overwrite").parquet(f"{table_path}/{name}/batch={n}")
        done.add(chunk, n)
    if n == 0:
        return C.good_bars(C.parse(files.limit(0)))
    return spark.read.parquet(f"{table_path}/bars").drop("batch")


# --- trade table upsert ----------------------------------------------------------------


def _tick_day(ts: str = "ts") -> F.Column:
    return bucket_start(ts, 1440).cast("date")


def _resolve_trades(pool: DataFrame) -> DataFrame:
    return TK.latest_versions(pool.select(*TK.TICK_COLUMNS)).drop("versions").withColumn("day", _tick_day())


def trade_table(spark: SparkSession, path: str) -> MergedTable:
    """The stored trades at ``path``, partitioned by trade day."""
    return MergedTable(spark, path, "day", ["trade_id"], _resolve_trades)


def _apply_tick_batch(table: KeyedTable, batch_rows: DataFrame, progress: dict | None = None) -> None:
    """Upsert one batch of prints."""
    rows = batch_rows.select(*TK.TICK_COLUMNS).withColumn("day", _tick_day())
    stored = table.read()
    days = rows.select("day")
    if stored is not None:
        replaced = stored.join(rows.select("trade_id").distinct(), "trade_id", "left_semi")
        days = days.unionByName(replaced.select("day"))
    touched = [r["day"] for r in days.distinct().collect()]
    table.upsert(rows, touched, _resolve_trades, progress)


def _tick_batches(
    ticks: DataFrame, saved: dict | None, batch: dt.timedelta, apply: Callable[[DataFrame, dict], None]
) -> None:
    """Call ``apply(prints, progress)`` for each ``batch``-wide cell of receive time with new prints, oldest first.

    The progress holds the number of prints of each finished cell. A cell that
    has more by now is taken again as a whole, so prints that turn up late with
    an older receive time get in. It has one entry per cell, not per print.
    """
    width = batch // dt.timedelta(microseconds=1)
    cell = F.floor(F.unix_micros("received_at") / width)
    done = dict(saved["cells"]) if saved and saved["width"] == width else {}
    for found in ticks.groupBy(cell.alias("cell")).count().orderBy("cell").collect():
        name = str(found["cell"])
        if done.get(name) == found["count"]:
            continue
        if found["cell"] is None:
            inside = F.col("received_at").isNull()
        else:
            start, end = (_EPOCH + (found["cell"] + i) * batch for i in (0, 1))
            inside = (F.col("received_at") >= utc_instant(start)) & (F.col("received_at") < utc_instant(end))
        done[name] = found["count"]
        apply(ticks.filter(inside), {"width": width, "cells": dict(done)})


def tick_upsert(
    spark: SparkSession, base: str, table_path: str | None = None, batch: dt.timedelta = dt.timedelta(days=5)
) -> DataFrame:
    """Land the trade feed in a table keyed by ``trade_id``, newest version winning.

    Batches are taken in increasing ``received_at``. A row replaces the stored
    trade when it is later, or equally late and greater in
    ``(ticker, ts, price, size)``. Batches are appended as they are and merged
    now and then (see :mod:`crossmark.sources.merged_table`), so a batch never
    searches the stored trades. A restart skips finished batches, unless prints were added to them.
    """
    if table_path is None:
        table_path = fresh_dir(spark, "tick-table")
    table = trade_table(spark, table_path)
    ticks = tables.ticks(spark, base)

    def append(rows: DataFrame, progress: dict) -> None:
        table.append(rows.select(*TK.TICK_COLUMNS).withColumn("day", _tick_day()), progress)

    _tick_batches(ticks, table.progress(), batch, append)
    out = table.read()
    if out is None:
        return tables.ticks(spark, base).select(*TK.TICK_COLUMNS).limit(0)
    return out.select(*TK.TICK_COLUMNS)


def stored_lookback_signals(
    spark: SparkSession,
    base: str,
    table_path: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = 5,
) -> DataFrame:
    """Signals over the ``days`` before ``as_of`` from the stored trades, after new prints have been taken in.

    The trade table is partitioned by day and holds one version of each trade,
    so only the days asked for are read, however long the history is.
    """
    table_path = table_path or fresh_dir(spark, "tick-table")
    tick_upsert(spark, base, table_path)
    table = trade_table(spark, table_path)
    table.merge()
    first = (as_of - dt.timedelta(days=days)).date()
    trades = table.read([first + dt.timedelta(days=i) for i in range(days + 1)])
    if trades is None:
        trades = tables.ticks(spark, base).limit(0)
    return S.label(B.lookback(B.to_bars(TK.valid_trades(trades)), as_of, days))


def tick_bars_incremental(
    spark: SparkSession, base: str, table_path: str | None = None, batch: dt.timedelta = dt.timedelta(days=5)
) -> DataFrame:
    """Keep a 30-minute bar table current as prints arrive.

    For each batch: find the ``(ticker, bucket)`` bars it touches, including
    the bars of the stored versions it replaces, and save that list; upsert
    the prints into the trade table; rebuild exactly those bars from every
    print received so far and upsert them, writing tombstones for bars left
    without a valid trade. The touched-bar list is saved before any table
    changes. A batch repeated after a stop adds to the list, so it rebuilds the
    bars of the stopped attempt and those of prints that came in since.
    """
    if table_path is None:
        table_path = fresh_dir(spark, "tick-bars")
    trades = KeyedTable(spark, f"{table_path}/trades", "day")
    bars = KeyedTable(spark, f"{table_path}/bars", "day")

    def bar_keys(df: DataFrame) -> DataFrame:
        return df.select("ticker", bucket_start("ts", 30).alias("datetime"))

    def on_batch(rows: DataFrame, progress: dict) -> None:
        n = (bars.progress() or {"batch": 0})["batch"] + 1
        keys_path = f"{table_path}/touched/batch={n}"
        keys = bar_keys(rows)
        stored = trades.read()
        if stored is not None:
            replaced = stored.join(rows.select("trade_id").distinct(), "trade_id", "left_semi")
            keys = keys.unionByName(bar_keys(replaced))
        keys.distinct().write.mode("append").parquet(keys_path)
        touched_keys = spark.read.schema(keys.schema).parquet(keys_path).distinct().withColumn("day", F.to_date("datetime"))
        _apply_tick_batch(trades, rows)
        days = [r["day"] for r in touched_keys.select("day").distinct().collect()]
        valid = TK.valid_trades(trades.read().filter(F.col("day").isin(days)))
        rebuilt = B.to_bars(valid).join(touched_keys.drop("day"), ["ticker", "datetime"], "left_semi")
        live = rebuilt.withColumn("_live", F.lit(True))
        dead = touched_keys.drop("day").join(rebuilt, ["ticker", "datetime"], "left_anti").select(
            "ticker", "datetime", *[F.lit(None).cast(t).alias(c) for c, t in
                                    [("open", "double"), ("high", "double"), ("low", "double"),
                                     ("close", "double"), ("volume", "long")]],
            F.lit(False).alias("_live"),
        )
        updates = live.unionByName(dead).withColumn("day", F.to_date("datetime"))

        def newest(pool: DataFrame) -> DataFrame:
            # rows of the last batch win: they were rebuilt from every print so far
            values = F.struct(*[c for c in pool.columns if c not in ("ticker", "datetime")])
            return pool.groupBy("ticker", "datetime").agg(F.max_by(values, "_batch").alias("v")).select("ticker", "datetime", "v.*")

        bars.upsert(updates.withColumn("_batch", F.lit(n)), days, newest, progress | {"batch": n})

    _tick_batches(tables.ticks(spark, base), bars.progress(), batch, on_batch)
    out = bars.read()
    if out is None:
        return B.to_bars(TK.clean_trades(tables.ticks(spark, base).limit(0)))
    return out.filter(F.col("_live")).select(*BAR_COLUMNS)


# --- bar history ---------------------------------------------------------------------

_HISTORY_ORDER = ["run_ts", "run_id", "fetched_at", "payload_id", "pos"]


def _resolve_history(pool: DataFrame) -> DataFrame:
    cols = [c for c in pool.columns if c not in ("ticker", "datetime")]
    order = F.struct(*[F.col(c) for c in _HISTORY_ORDER])
    return (
        pool.groupBy("ticker", "datetime")
        .agg(F.max_by(F.struct(*cols), order).alias("v"))
        .select("ticker", "datetime", "v.*")
    )


def history_upsert(
    spark: SparkSession,
    base: str,
    table_path: str | None = None,
    batch: dt.timedelta = dt.timedelta(days=7),
    period: int = 20,
) -> DataFrame:
    """Merge each run's snapshot rows into one bar history keyed by ticker and bar time.

    Runs are merged in batches, oldest first; a run that turns up late is merged
    in a later batch. Within the table the
    row of the run with the greatest ``(run_ts, run_id)`` wins, and within a
    run the last row in signal order, so merging a run again or merging runs
    out of order leaves the same table. Batches are appended and merged into a base
    now and then, so the newest versions are read without every run's rows.
    """
    if table_path is None:
        table_path = fresh_dir(spark, "history")
    table = MergedTable(spark, table_path, "day", ["ticker", "datetime"], _resolve_history)

    def signals(chosen: DataFrame) -> DataFrame:
        rows = FJ.all_run_signals(spark, base, period, chosen=chosen).withColumn("day", F.to_date("datetime"))
        return rows.select(*SIGNAL_COLUMNS, "run_id", "run_ts", "fetched_at", "payload_id", "pos", "day")

    with_payloads = tables.quote_payloads(spark, base).select("run_id")
    runs = tables.runs(spark, base).select("run_id", "started_at").join(with_payloads, "run_id", "left_semi")
    done = DoneList(spark, table_path, "run_id")
    n = done.last_batch()
    while True:
        pending = done.pending(runs)
        start = _earliest(pending, "started_at")
        if start is None:
            break
        n += 1
        chosen = pending.filter(F.col("started_at") < utc_instant(_grid_end(start, batch)))
        table.append(signals(chosen))
        done.add(chosen, n)
    out = table.read()
    cols = SIGNAL_COLUMNS + ["run_id", "run_ts"]
    if out is None:
        return signals(runs.limit(0)).select(*cols)
    return out.select(*cols)
