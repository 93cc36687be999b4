"""Streams of trades show their results while they run; bars of several sizes and watchlists read each trade once.

All prints and runs that are built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crossmark.operators import bars as B
from crossmark.operators import signals as S
from crossmark.operators import ticks as TK
from crossmark.plans import fetch_jobs as FJ
from crossmark.plans import market as M
from crossmark.plans import streams as ST
from crossmark.schemas import BAR_SCHEMA
from crossmark.sources import tables
from crossmark.streaming import tick_bars as TB
from tests.compare import assert_same
from tests.test_incremental_and_streams import _chunks, _shuffled_parts

HOUR = dt.timedelta(hours=1)


def final_bars(spark, base):
    return B.to_bars(TK.clean_trades(TB.counted(tables.ticks(spark, base), HOUR).drop("_deadline")))


@pytest.mark.parametrize("in_order", [True, False])
def test_labels_grow_with_each_file(spark, sf0001, tmp_path, monkeypatch, in_order):
    source, folder = os.path.join(sf0001, "ticks.parquet"), tmp_path / "tables" / "ticks.parquet"
    if in_order:
        _chunks(source, folder, "received_at", 4, "part")
    else:
        _shuffled_parts(source, folder, 4)
    expected = S.label(final_bars(spark, sf0001), last_label="HOLD").toPandas()
    settle, seen = TB.TickBarSink.settle, []

    def settle_and_read(sink):
        settle(sink)
        rows = sink.signals().collect()
        known = {(r.ticker, r.datetime): (r.mms, r.status) for r in expected.itertuples()}
        assert all(known[r["ticker"], r["datetime"]][1] == r["status"] for r in rows)
        seen.append(len(rows))

    monkeypatch.setattr(TB.TickBarSink, "settle", settle_and_read)
    assert_same(ST.stream_tick_signals(spark, str(tmp_path / "tables"), str(tmp_path / "run")), expected)
    assert seen == sorted(seen) and (not in_order or 0 < seen[0] < seen[1] < seen[2])


def test_many_waiting_files_are_read_in_few_micro_batches(spark, sf0001, tmp_path, monkeypatch):
    _shuffled_parts(os.path.join(sf0001, "ticks.parquet"), tmp_path / "tables" / "ticks.parquet", 11)
    monkeypatch.setattr(ST, "BACKLOG_BATCHES", 3)
    sink = ST.run_stored_ticks(spark, str(tmp_path / "tables"), str(tmp_path / "run"), HOUR)
    assert sink.last_epoch() == 2 and len(sink.read_files) == 11
    assert_same(sink.bars(), final_bars(spark, sf0001).toPandas())


def test_all_bars_final_before_the_feed_closes(spark, tmp_path):
    day = dt.datetime(2026, 3, 2, 14, tzinfo=dt.timezone.utc)
    prints = [(i, "ABCD3", day + i * HOUR, 10.0 + i, 100, day + i * HOUR) for i in range(3)]
    prints.append((9, "ABCD3", day, 99.0, 100, day + 9 * HOUR))  # too late to count, but it ends the waiting
    schema = "trade_id long, ticker string, ts timestamp, price double, size long, received_at timestamp"
    spark.createDataFrame(prints, schema).write.parquet(str(tmp_path / "ticks.parquet"))
    assert [r["close"] for r in ST.stream_tick_bars(spark, str(tmp_path)).orderBy("datetime").collect()] == [10.0, 11.0, 12.0]
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "none" / "ticks.parquet"))
    assert ST.stream_tick_signals(spark, str(tmp_path / "none")).count() == 0


def test_watchlist_filter_comes_before_the_first_shuffle(spark, odd):
    ticks = tables.ticks(spark, odd)
    some = [r[0] for r in ticks.groupBy("ticker").count().orderBy("ticker").limit(3).collect()]
    moved = ticks.limit(40).select(
        "trade_id", F.lit(some[0]).alias("ticker"), "ts", "price", "size", (F.col("received_at") + dt.timedelta(days=9)).alias("received_at")
    )
    both = ticks.select(*TK.TICK_COLUMNS).unionByName(moved)  # corrections that move trades to a listed ticker
    for selection in (some, spark.createDataFrame([(t,) for t in some], "ticker string")):
        for most_ids in (1_000_000, 1):
            kept = TK.versions_of_tickers(both, selection, most_ids)
            got = B.select_tickers(TK.clean_trades(kept), selection)
            assert_same(got, B.select_tickers(TK.clean_trades(both), selection).toPandas())
    plan = TK.clean_trades(TK.versions_of_tickers(ticks, some))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("LeftSemi")


def test_intervals_that_are_no_multiples_of_each_other(spark, odd):
    trades = TK.clean_trades(tables.ticks(spark, odd))
    for minutes in (20, 30, 1440):
        got = B.to_multi_interval_bars(trades, (20, 30, 1440)).filter(F.col("interval_minutes") == minutes)
        assert_same(got.drop("interval_minutes"), B.to_bars(trades, minutes).toPandas())


def test_runs_of_the_same_second_keep_their_snapshots(spark, odd, tmp_path):
    for name in ("runs", "quote_payloads"):
        pq.write_table(pq.read_table(os.path.join(odd, f"{name}.parquet")), tmp_path / f"{name}.parquet")
    runs = pq.read_table(tmp_path / "runs.parquet").to_pandas()
    with_bars = {r["run_id"] for r in FJ.run_summary(spark, odd).filter("snapshot_written").collect()}
    ids = sorted(with_bars)[:3]
    runs.loc[runs["run_id"].isin(ids), "started_at"] = runs["started_at"].dropna().iloc[0]
    runs.to_parquet(tmp_path / "runs.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    base = str(tmp_path)
    expected = FJ.all_run_signals(spark, base).groupBy("run_id").count().toPandas()
    for _ in range(2):  # the second time nothing is left to write
        assert_same(FJ.snapshot_backfill(spark, base, str(tmp_path / "out")).groupBy("run_id").count(), expected)
    assert_same(FJ.fetch_to_snapshot(spark, base, str(tmp_path / "fetched")).groupBy("run_id").agg(F.count("*").alias("n")).select("run_id").filter(F.col("run_id").isin(ids)), expected[expected.run_id.isin(ids)][["run_id"]])


def test_one_run_reports_rows_and_reasons(spark, odd, tmp_path):
    run_id = FJ.latest_fetched_run(spark, odd)
    rows = FJ.payload_snapshot_run(spark, odd, run_id, str(tmp_path / "snapshots"))
    report = spark.read.parquet(str(tmp_path / "snapshots-reports" / "*"))
    skipped = FJ.skipped_tickers(spark, odd).filter(F.col("run_id") == run_id)
    assert_same(report.filter("reason IS NOT NULL").select("payload_id", "reason"), skipped.select("payload_id", "reason").toPandas())
    counts = {r["ticker"]: r["rows_processed"] for r in report.filter("rows_processed > 0").collect()}
    assert counts == {r["ticker"]: r["count"] for r in rows.groupBy("ticker").count().collect()} and counts


@pytest.mark.parametrize(
    "closes, status",
    [
        ([1e-17, 3e-17, 2e-17, 2e-17], ["HOLD", "BUY", "HOLD", "NEUTRO"]),  # the last two equal their mean
        ([1e17, 3e17, 2e17, 1e17], ["HOLD", "BUY", "HOLD", "SELL"]),
        ([0.1234567890123, 0.1234567890125, 0.1234567890124, 0.5], ["HOLD", "BUY", "HOLD", "BUY"]),
        ([1e300, 5.0, 0.0, 1e300], ["HOLD", "SELL", "HOLD", "BUY"]),
    ],
)
def test_unusual_closes_are_compared_exactly(spark, closes, status):
    start = dt.datetime(2026, 3, 2, 13)
    rows = [("T", start + i * HOUR, c, c, c, c, 1) for i, c in enumerate(closes)]
    got = S.label(spark.createDataFrame(rows, BAR_SCHEMA), keep_exact=True).orderBy("datetime").collect()
    assert [r["status"] for r in got] == status
    assert all(abs(r["mms"] / (sum(closes[: i + 1]) / (i + 1)) - 1) < 1e-12 for i, r in enumerate(got))
