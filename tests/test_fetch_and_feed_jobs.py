"""The fetch job, the backtest and the bar stream against plain versions."""

import math
import os
from collections import defaultdict

import pytest

from crossmark.operators import signals as S
from crossmark.plans import fetch_jobs as FJ
from crossmark.plans import market as M
from crossmark.plans import streams
from crossmark.sources import snapshots as SN
from crossmark.sources import tables


def expected_scan(payloads, retries):
    by_ticker = defaultdict(list)
    for p in sorted(payloads, key=lambda p: (p["fetched_at"], p["payload_id"])):
        by_ticker[p["ticker"]].append(p)
    out = {}
    for ticker, answers in by_ticker.items():
        for i, p in enumerate(answers):
            if (p["run_id"], ticker) in out:
                continue
            tries = 1
            while answers[i]["http_status"] == 429 and tries <= retries and i + 1 < len(answers):
                i, tries = i + 1, tries + 1
            out[p["run_id"], ticker] = (tries, answers[i]["http_status"], answers[i]["body"])
    return out


@pytest.mark.parametrize("retries", [0, 1, 3])
def test_quote_scan_retries_rate_limits(spark, odd, retries):
    payloads = tables.quote_payloads(spark, odd).collect()
    rows = FJ.quote_scan(spark, odd, retries=retries).collect()
    got = {(r["run_id"], r["ticker"]): (r["tries"], r["http_status"], r["body"]) for r in rows}
    assert len(rows) == len(got) and got == expected_scan(payloads, retries)
    errors = [r["error"] for r in rows if r["error"] and "token=" in r["error"]]
    assert all("token=***" in e for e in errors)


def test_fetch_to_snapshot_reports_what_it_wrote(spark, odd, tmp_path):
    path = str(tmp_path / "job")
    report = FJ.fetch_to_snapshot(spark, odd, path).collect()
    assert {(r["run_id"], r["ticker"]) for r in report} == set(expected_scan(tables.quote_payloads(spark, odd).collect(), 1))
    history = SN.read_history(spark, f"{path}/snapshots")
    assert sum(r["rows_processed"] for r in report) == history.count() > 0
    assert sum(r["alerts"] for r in report) == history.filter("status IN ('BUY', 'SELL')").count()
    assert all(r["rows_processed"] == 0 for r in report if r["reason"])
    folders = sorted(os.listdir(f"{path}/snapshots"))
    assert len(folders) == len({r["run_id"] for r in report if r["reason"] is None})
    assert sorted(FJ.fetch_to_snapshot(spark, odd, path).collect()) == sorted(report)
    assert sorted(os.listdir(f"{path}/snapshots")) == folders


def test_backtest_follows_each_series(spark, sf0001, tmp_path):
    series = defaultdict(list)
    for r in M.multi_period_signals(spark, sf0001).orderBy("datetime").collect():
        series[r["ticker"], r["period"]].append(r)
    got = {(r["ticker"], r["period"]): r for r in M.crossover_backtest(spark, sf0001, str(tmp_path)).collect()}
    assert got.keys() == series.keys()
    for key, bars in series.items():
        start, earned = None, []
        for bar in bars:
            if bar["status"] == "BUY" and start is None:
                start = bar["close"]
            elif bar["status"] == "SELL" and start is not None:
                earned.append(bar["close"] / start)
                start = None
        if start is not None:
            earned.append(bars[-1]["close"] / start)
        row = got[key]
        assert (row["trades"], row["wins"]) == (len(earned), sum(x > 1 for x in earned))
        assert math.isclose(row["growth"], math.prod(earned)) and math.isclose(row["hold_growth"], bars[-1]["close"] / bars[0]["close"])
    assert spark.read.parquet(str(tmp_path / "trades")).count() == sum(r["trades"] for r in got.values())


@pytest.mark.parametrize("parts", [1, 3])
def test_bar_stream_equals_the_labels_of_the_newest_bars(spark, odd, tmp_path, parts):
    feed = tables.read_table(spark, odd, "bar_feed")
    newest = {}
    for r in sorted(feed.collect(), key=lambda r: (r["received_at"], r["delivery_id"])):
        if r["close"] is not None and math.isfinite(r["close"]):
            newest[r["ticker"], r["bar_start"]] = (r["ticker"], r["bar_start"], r["close"])
    bars = spark.createDataFrame(list(newest.values()), "ticker string, datetime timestamp_ntz, close double")
    expected = {(r["ticker"], r["datetime"]): (r["close"], r["mms"], r["status"]) for r in S.label(bars).collect()}
    feed.repartition(parts).write.parquet(str(tmp_path / "in" / "bar_feed.parquet"))
    got = streams.stream_bar_signals(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert len(got) == len(expected)
    assert {(r["ticker"], r["datetime"]): (r["close"], r["mms"], r["status"]) for r in got} == expected
