"""Snapshot writing and reading: layout, stamps, empty runs and time zones."""

import datetime as dt
import glob
import os

import pandas as pd
from pyspark.sql import functions as F

from crossmark.functions import run_stamp, utc_instant
from crossmark.plans import fetch_jobs as FJ
from crossmark.plans import market as M
from crossmark.plans import tick_runs as TR
from crossmark.sources import snapshots as SN
from tests.compare import assert_same

UTC = dt.timezone.utc


def test_run_stamp_is_sao_paulo_local_time(spark):
    stamp = spark.range(1).select(run_stamp(utc_instant(dt.datetime(2025, 11, 27, 17, 30, 0, 900000)))).first()[0]
    assert stamp == "2025-11-27_14-30-00"


def test_roundtrip_in_another_session_zone(spark, sf0001, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        back = TR.snapshot_roundtrip(spark, sf0001, str(tmp_path / "snap"))
        expected = M.signals(spark, sf0001)
        assert_same(back, expected.toPandas())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    text = open(sorted(glob.glob(str(tmp_path / "snap" / "part-*.csv")))[0]).read().splitlines()
    assert text[0] == "ticker,datetime,open,high,low,close,volume,mms,status"
    assert text[1].split(",")[1].count(":") == 2 and "T" not in text[1].split(",")[1]


def _payloads(spark, rows):
    return spark.createDataFrame(
        rows, "payload_id long, run_id long, ticker string, fetched_at timestamp, http_status int, body string, error string"
    )


def test_payload_snapshot_run_writes_one_stamped_folder(spark, sf001, tmp_path):
    run_id = FJ.latest_fetched_run(spark, sf001)
    rows = FJ.payload_snapshot_run(spark, sf001, run_id, str(tmp_path))
    folders = os.listdir(tmp_path)
    assert len(folders) == 1 and folders[0].startswith("analise_b3_")
    back = SN.read_snapshot(spark, str(tmp_path / folders[0]))
    assert_same(back, rows.toPandas())
    parts = sorted(glob.glob(str(tmp_path / folders[0] / "part-*.csv")))
    written = pd.concat([pd.read_csv(p) for p in parts])
    keys = list(zip(written["ticker"], written["datetime"]))
    assert keys == sorted(keys)


def test_several_tasks_write_one_run(spark, tmp_path):
    # made-up labelled bars for the test
    name = "analise_b3_2026-03-02_10-00-05"
    rows = spark.range(400).selectExpr(
        f"'{name}' AS snapshot", "concat('T', 100 + id % 50) AS ticker",
        "timestamp_ntz'2026-03-02 10:00:00' + make_interval(0, 0, 0, 0, 0, int(id)) AS datetime",
        "1d AS open", "1d AS high", "1d AS low", "1d AS close", "id AS volume", "1d AS mms", "'HOLD' AS status",
    )
    SN.write_run_snapshots(rows, [name], str(tmp_path))
    parts = [pd.read_csv(p) for p in sorted(glob.glob(str(tmp_path / name / "part-*.csv")))]
    assert len(parts) > 1 and max(map(len, parts)) < 200
    written = pd.concat(parts)
    keys = list(zip(written["ticker"], written["datetime"]))
    assert len(keys) == 400 and keys == sorted(keys)


def test_history_reads_both_layouts(spark, tmp_path):
    # made-up snapshot rows for the test
    rows = "ticker,datetime,open,high,low,close,volume,mms,status\nAAA3,2026-03-02 13:00:00,1.0,,1.0,1.5,100,1.5,NEUTRO\n"
    (tmp_path / "analise_b3_2026-03-02_10-00-05.csv").write_text(rows)
    os.makedirs(tmp_path / "analise_b3_2026-03-02_11-00-07")
    (tmp_path / "analise_b3_2026-03-02_11-00-07" / "part-00000.csv").write_text(rows)
    hist = SN.read_history(spark, str(tmp_path)).orderBy("run_ts").collect()
    assert [r["run_ts"] for r in hist] == [dt.datetime(2026, 3, 2, 13, 0, 5), dt.datetime(2026, 3, 2, 14, 0, 7)]
    assert hist[0]["high"] is None and hist[0]["volume"] == 100 and hist[0]["status"] == "NEUTRO"


def test_history_latest_only_keeps_the_newest_run(spark, tmp_path):
    # made-up snapshot rows for the test: the second run revises the 13:00 bar
    head = "ticker,datetime,open,high,low,close,volume,mms,status\n"
    first = head + "AAA3,2026-03-02 13:00:00,1.0,1.0,1.0,1.5,100,1.5,HOLD\nAAA3,2026-03-02 13:30:00,1,1,1,2.0,5,1.75,NEUTRO\n"
    second = head + "AAA3,2026-03-02 13:00:00,1.0,1.0,1.0,1.6,120,1.6,NEUTRO\nBBB4,2026-03-02 13:00:00,,,,3.0,,3.0,NEUTRO\n"
    (tmp_path / "analise_b3_2026-03-02_10-00-05.csv").write_text(first)
    (tmp_path / "analise_b3_2026-03-02_11-00-07.csv").write_text(second)
    latest = SN.read_history(spark, str(tmp_path), latest_only=True).orderBy("ticker", "datetime").collect()
    assert [(r["ticker"], str(r["datetime"]), r["close"]) for r in latest] == [
        ("AAA3", "2026-03-02 13:00:00", 1.6),
        ("AAA3", "2026-03-02 13:30:00", 2.0),
        ("BBB4", "2026-03-02 13:00:00", 3.0),
    ]
    assert latest[0]["run_ts"] == dt.datetime(2026, 3, 2, 14, 0, 7) and latest[2]["open"] is None


def test_backfill_and_history_agree(spark, odd, tmp_path):
    base_path = str(tmp_path / "runs")
    backfill = FJ.snapshot_backfill(spark, odd, base_path)
    expected = FJ.all_run_signals(spark, odd).select("run_id", "run_ts", *SN.SIGNAL_COLUMNS)
    assert_same(backfill, expected.toPandas())
    again = FJ.snapshot_backfill(spark, odd, base_path)
    assert again.count() == backfill.count()
    hist = FJ.snapshot_history(spark, odd, base_path)
    cut = expected.withColumn("run_ts", F.date_trunc("second", "run_ts").cast("timestamp_ntz")).drop("run_id")
    assert_same(hist.select(*cut.columns), cut.toPandas())


def test_run_without_bars_writes_nothing_and_null_closes_write_empty(spark, tmp_path):
    # invented payloads: one run with only failures, one whose bars all lack a close
    at = dt.datetime(2026, 3, 2, 14, 0, tzinfo=UTC)
    body = '{"historicalData":[{"date":1772460000,"open":1,"high":1,"low":1,"close":null,"volume":5}]}'
    payloads = _payloads(spark, [
        (1, 10, "AAA3", at, 502, "<html></html>", "502 for url https://x/?token=abc&interval=30m"),
        (2, 20, "AAA3", at, 200, body, None),
    ])
    runs = spark.createDataFrame([(10, at), (20, at + dt.timedelta(hours=1))], "run_id long, started_at timestamp")
    base = tmp_path / "tables"
    payloads.write.parquet(str(base / "quote_payloads.parquet"))
    runs.write.parquet(str(base / "runs.parquet"))
    out = tmp_path / "snap"
    assert FJ.payload_snapshot_run(spark, str(base), 10, str(out)).count() == 0
    assert not out.exists()
    assert FJ.payload_snapshot_run(spark, str(base), 20, str(out)).count() == 0
    assert len(os.listdir(out)) == 1
    summary = {r["run_id"]: (r["rows_processed"], r["snapshot_written"]) for r in FJ.run_summary(spark, str(base)).collect()}
    assert summary == {10: (0, False), 20: (0, True)}
    skipped = FJ.skipped_tickers(spark, str(base)).first()
    assert skipped["reason"] == "request_failed" and "token=***&" in skipped["error"]


def test_compact_alerts_file(spark, sf001, tmp_path):
    rows = FJ.compact_alerts_run(spark, sf001, base_path=str(tmp_path)).collect()
    assert rows and {r["status"] for r in rows} <= {"BUY", "SELL", "HOLD"}
    assert all(r["mms"] == round(r["mms"], 2) and r["periodo_mms"] == 20 for r in rows)
    (folder,) = os.listdir(tmp_path)
    assert folder.startswith("alerts_") and folder.endswith(".csv")
    lines = open(sorted(glob.glob(str(tmp_path / folder / "part-*.csv")))[0]).read().splitlines()
    assert lines[0] == "ticker,datetime,status,close,mms,periodo_mms"
    assert "T" in lines[1].split(",")[1]


def test_all_writers_share_one_layout(spark, odd, tmp_path):
    base_path = str(tmp_path / "runs")
    before = FJ.snapshot_backfill(spark, odd, base_path).count()
    FJ.payload_snapshot_run(spark, odd, base_path=base_path)
    FJ.compact_alerts_run(spark, odd, base_path=base_path)
    assert SN.read_history(spark, base_path).count() == before
    written = FJ.run_summary(spark, odd).filter("snapshot_written").count()
    assert len([n for n in os.listdir(base_path) if n.startswith("analise_b3_")]) == written


def test_volumes_written_as_floats_are_read(spark, tmp_path):
    # made-up snapshot rows for the test
    rows = "ticker,datetime,open,high,low,close,volume,mms,status\nAAA3,2026-03-02 13:00:00,1,1,1,1.5,100.0,1.5,HOLD\nAAA3,2026-03-02 13:30:00,1,1,1,1.5,,1.5,NEUTRO\n"
    (tmp_path / "analise_b3_2026-03-02_10-00-05.csv").write_text(rows)
    assert [r["volume"] for r in SN.read_history(spark, str(tmp_path)).orderBy("datetime").collect()] == [100, None]
