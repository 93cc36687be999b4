"""Incremental and streaming jobs equal their batch counterparts, across restarts."""

import datetime as dt
import math
import os
import random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crossmark.operators import bars as B
from crossmark.operators import signals as S
from crossmark.operators import ticks as TK
from crossmark.plans import fetch_jobs as FJ
from crossmark.plans import incremental as INC
from crossmark.plans import market as M
from crossmark.plans import streams as ST
from crossmark.sources import tables
from crossmark.sources.keyed_table import KeyedTable
from crossmark.streaming import tick_bars as TB
from tests.compare import assert_same
from tests.stream_plain import accepted_payload_bars


def _same_rows(a, b):
    assert_same(a, b.toPandas())


def test_tick_upsert_equals_dedup_and_is_idempotent(spark, sf0001, tmp_path):
    path = str(tmp_path / "ticks")
    first = INC.tick_upsert(spark, sf0001, path, batch=dt.timedelta(days=2))
    expected = M.tick_dedup(spark, sf0001).drop("versions")
    _same_rows(first, expected)
    again = INC.tick_upsert(spark, sf0001, path, batch=dt.timedelta(days=2))
    _same_rows(again, expected)


def test_tick_bars_incremental_equals_batch_bars(spark, sf0001, tmp_path):
    path = str(tmp_path / "bars")
    got = INC.tick_bars_incremental(spark, sf0001, path, batch=dt.timedelta(days=3))
    _same_rows(got, M.ohlcv_bars(spark, sf0001))
    again = INC.tick_bars_incremental(spark, sf0001, path, batch=dt.timedelta(days=3))
    _same_rows(again, M.ohlcv_bars(spark, sf0001))


def test_history_upsert_equals_history_latest(spark, sf001, tmp_path):
    path = str(tmp_path / "history")
    got = INC.history_upsert(spark, sf001, path, batch=dt.timedelta(days=4))
    expected = FJ.history_latest(spark, sf001)
    _same_rows(got, expected)
    _same_rows(INC.history_upsert(spark, sf001, path), expected)


def test_raw_payload_ingest_is_idempotent_and_masks_tokens(spark, odd, tmp_path):
    path = str(tmp_path / "raw")
    INC.raw_payload_ingest(spark, odd, path)
    stored = INC.raw_payload_ingest(spark, odd, path)
    assert stored.count() == tables.quote_payloads(spark, odd).count()
    assert stored.select("payload_id").distinct().count() == stored.count()
    assert stored.filter(F.col("error").rlike("token=[^*]")).count() == 0
    assert stored.filter(F.col("ok") != F.col("reason").isNull()).count() == 0


def _chunks(src: str, dest, sort_col: str, n: int, prefix: str):
    table = pq.read_table(src).sort_by([(sort_col, "ascending")])
    os.makedirs(dest, exist_ok=True)
    step = math.ceil(table.num_rows / n)
    for i in range(n):
        path = os.path.join(dest, f"{prefix}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        # a file stream takes new files in modification-time order: make it the chunk order
        os.utime(path, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))
    return table.schema


def _shuffled_parts(src: str, dest, n: int):
    """The table's rows in random order, in part files of random age."""
    table = pq.read_table(src)
    order = list(range(table.num_rows))
    random.Random(7).shuffle(order)
    os.makedirs(dest)
    for i in range(n):
        pq.write_table(table.take(order[i::n]), os.path.join(dest, f"part-{i:03d}.parquet"))


def test_streams_do_not_depend_on_file_order(spark, sf0001, tmp_path):
    base = tmp_path / "tables"
    for name in ("ticks", "quote_payloads"):
        _shuffled_parts(os.path.join(sf0001, f"{name}.parquet"), base / f"{name}.parquet", 3)
    for job in (ST.stream_tick_bars, ST.stream_tick_signals, ST.stream_payload_signals):
        _same_rows(job(spark, str(base), str(tmp_path / f"{job.__name__}-3")), job(spark, sf0001, str(tmp_path / job.__name__)))


def _stream(spark, folder, schema_df, glob):
    return (
        spark.readStream.schema(schema_df.schema)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(folder))
    )


def test_payload_stream_equals_rule_across_batches_and_restart(spark, odd, tmp_path):
    src = os.path.join(odd, "quote_payloads.parquet")
    chunks = tmp_path / "chunks"
    _chunks(src, chunks, "fetched_at", 6, "quote_payloads")
    schema_df = spark.read.parquet(src)
    # first run sees half of the files, the restart sees the rest
    half = tmp_path / "half"
    os.makedirs(half)
    names = sorted(os.listdir(chunks))
    for name in names[:3]:
        os.link(chunks / name, half / name)
    out = str(tmp_path / "out")
    ST.run_payload_stream(_stream(spark, half, schema_df, "quote_payloads-*.parquet"), out)
    for name in names[3:]:
        os.link(chunks / name, half / name)
    got = ST.run_payload_stream(_stream(spark, half, schema_df, "quote_payloads-*.parquet"), out).collect()
    clean = [r.asDict() for r in FJ.clean_bars(spark, odd).filter(F.col("datetime").isNotNull()).collect()]
    expected = accepted_payload_bars(clean)
    assert len(got) == len(expected)
    for r in got:
        m, status = expected[(r["ticker"], r["datetime"])]
        assert r["status"] == status
        assert math.isclose(r["mms"], m, rel_tol=1e-12)


@pytest.mark.parametrize("lateness", [None, dt.timedelta(hours=1)])
def test_tick_stream_bars_and_signals_equal_batch(spark, sf0001, tmp_path, lateness):
    src = os.path.join(sf0001, "ticks.parquet")
    chunks = tmp_path / "ticks"
    _chunks(src, chunks, "received_at", 5, "ticks")
    schema_df = spark.read.parquet(src)
    sink = TB.run_tick_stream(
        _stream(spark, chunks, schema_df, "ticks-*.parquet"), str(tmp_path / "out"), str(tmp_path / "ck"),
        lateness, period=20,
    )
    counted = TB.counted(tables.ticks(spark, sf0001), lateness).drop("_deadline")
    expected_bars = B.to_bars(TK.clean_trades(counted))
    _same_rows(sink.bars(), expected_bars)
    expected_signals = S.label(expected_bars, last_label="HOLD")
    _same_rows(sink.signals(), expected_signals)
    if lateness is None:
        _same_rows(sink.bars(), M.ohlcv_bars(spark, sf0001))


def test_tick_stream_resumes_from_checkpoint(spark, sf0001, tmp_path):
    src = os.path.join(sf0001, "ticks.parquet")
    chunks = tmp_path / "ticks"
    _chunks(src, chunks, "received_at", 5, "ticks")
    feed = tmp_path / "feed"
    feed.mkdir()
    names = sorted(os.listdir(chunks))
    for name in names[:2]:
        os.link(chunks / name, feed / name)
    schema_df = spark.read.parquet(src)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    lateness = dt.timedelta(hours=1)
    first = TB.run_tick_stream(
        _stream(spark, feed, schema_df, "ticks-*.parquet"), out, ck, lateness, period=20, close_feed=False
    )
    emitted_early = first.bars().count()
    for name in names[2:]:
        os.link(chunks / name, feed / name)
    sink = TB.run_tick_stream(_stream(spark, feed, schema_df, "ticks-*.parquet"), out, ck, lateness, period=20)
    counted = TB.counted(tables.ticks(spark, sf0001), lateness).drop("_deadline")
    expected_bars = B.to_bars(TK.clean_trades(counted))
    assert 0 < emitted_early < expected_bars.count()
    _same_rows(sink.bars(), expected_bars)
    _same_rows(sink.signals(), S.label(expected_bars, last_label="HOLD"))


def test_tick_stream_close_then_restart_emits_each_bar_once(spark, sf0001, tmp_path):
    src = os.path.join(sf0001, "ticks.parquet")
    chunks = tmp_path / "ticks"
    _chunks(src, chunks, "received_at", 5, "ticks")
    feed = tmp_path / "feed"
    feed.mkdir()
    names = sorted(os.listdir(chunks))
    for name in names[:2]:
        os.link(chunks / name, feed / name)
    schema_df = spark.read.parquet(src)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    lateness = dt.timedelta(hours=1)
    TB.run_tick_stream(_stream(spark, feed, schema_df, "ticks-*.parquet"), out, ck, lateness, period=20)
    early = TB.counted(spark.read.parquet(*[str(chunks / n) for n in names[:2]]), lateness)
    close_mark = early.agg(F.max("_deadline")).first()[0]
    for name in names[2:]:
        os.link(chunks / name, feed / name)
    sink = TB.run_tick_stream(_stream(spark, feed, schema_df, "ticks-*.parquet"), out, ck, lateness, period=20)
    late = TB.counted(spark.read.parquet(*[str(chunks / n) for n in names[2:]]), lateness).filter(
        F.col("_deadline") > close_mark
    )
    expected = B.to_bars(TK.clean_trades(early.drop("_deadline"))).unionByName(
        B.to_bars(TK.clean_trades(late.drop("_deadline")))
    )
    assert early.count() > 0 and late.count() > 0
    got = sink.bars()
    assert got.count() == got.select("ticker", "datetime").distinct().count()
    _same_rows(got, expected)


def test_table_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    base = tmp_path / "tables"
    _chunks(os.path.join(sf0001, "ticks.parquet"), base / "ticks.parquet", "received_at", 3, "part")
    got = ST.stream_tick_bars(spark, str(base), str(tmp_path / "run"), lateness=None)
    _same_rows(got, M.ohlcv_bars(spark, sf0001))


class Stopped(Exception):
    """Stands for a job that ends in the middle of its work."""


def _stop_at(monkeypatch, owner, name: str, call: int) -> None:
    """Make the given call of ``owner.name``, counted from 1, stop the job before it does anything."""
    real, calls = getattr(owner, name), []

    def counted(*args, **kwargs):
        calls.append(name)
        if len(calls) == call:
            raise Stopped
        return real(*args, **kwargs)

    monkeypatch.setattr(owner, name, counted)


def _older_part(src: str, base, share: float) -> str:
    """A copy of the trade feed without a random part of its rows, as if they had not come in yet."""
    table = pq.read_table(os.path.join(src, "ticks.parquet"))
    keep = random.Random(3)
    base.mkdir()
    pq.write_table(table.filter(pa.array([keep.random() < share for _ in range(table.num_rows)])), base / "ticks.parquet")
    return str(base)


@pytest.mark.parametrize("job, batch_job", [(INC.tick_upsert, M.tick_dedup), (INC.tick_bars_incremental, M.ohlcv_bars)])
@pytest.mark.parametrize("call", [1, 2, 4])
def test_tables_survive_a_stop_before_the_switch(spark, sf0001, tmp_path, monkeypatch, job, batch_job, call):
    """The stopped job saw half of the prints; the next one sees all, also in the cells already done."""
    part, path, width = _older_part(sf0001, tmp_path / "part", 0.5), str(tmp_path / "table"), dt.timedelta(days=9)
    with monkeypatch.context() as patch:
        _stop_at(patch, KeyedTable, "_switch", call)
        with pytest.raises(Stopped):
            job(spark, part, path, batch=width)
            job(spark, sf0001, path, batch=width)
    _same_rows(job(spark, sf0001, path, batch=width), batch_job(spark, sf0001).drop("versions"))


def test_a_stop_during_the_first_write_leaves_no_table(spark, sf0001, odd, tmp_path):
    os.makedirs(tmp_path / "ticks" / "data" / "write=1" / "_temporary")
    _same_rows(INC.tick_upsert(spark, sf0001, str(tmp_path / "ticks")), M.tick_dedup(spark, sf0001).drop("versions"))
    os.makedirs(tmp_path / "raw" / "_temporary")
    stored = INC.raw_payload_ingest(spark, odd, str(tmp_path / "raw"))
    assert stored.count() == tables.quote_payloads(spark, odd).count()


def test_a_partition_whose_rows_all_moved_is_gone(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "moves"), "day")
    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 3)

    def last(pool):
        return pool.groupBy("id").agg(F.max("day").alias("day"))

    table.upsert(spark.createDataFrame([(1, first)], "id long, day date"), [first], last, {"step": 1})
    table.upsert(spark.createDataFrame([(1, second)], "id long, day date"), [first, second], last, {"step": 2})
    assert [tuple(r) for r in table.read().select("id", "day").collect()] == [(1, second)]
    assert table.progress() == {"step": 2}
    table.upsert(spark.createDataFrame([(2, None)], "id long, day date"), [None], last)
    assert {tuple(r) for r in table.read().select("id", "day").collect()} == {(1, second), (2, None)}


def _forget_later_batches(path: str) -> None:
    """As if the job had stopped after writing its later batches but before recording them."""
    for name in os.listdir(os.path.join(path, "done")):
        if name != "batch=1":
            os.rename(os.path.join(path, "done", name), os.path.join(path, f"forgotten-{name}"))


def test_history_upsert_replays_runs_recorded_as_unfinished(spark, odd, tmp_path):
    path = str(tmp_path / "history")
    INC.history_upsert(spark, odd, path, batch=dt.timedelta(days=3))
    _forget_later_batches(path)
    _same_rows(INC.history_upsert(spark, odd, path, batch=dt.timedelta(days=3)), FJ.history_latest(spark, odd))
