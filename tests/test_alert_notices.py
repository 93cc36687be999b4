"""Alert notices from polled quotes against labels made anew after every answer."""

from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from crossmark.plans import fetch_jobs as FJ
from crossmark.plans import streams
from crossmark.sources import quote_source as QS
from crossmark.sources import tables


def alerts(closes, period=20):
    """``{time: (alert, close, mean)}`` of one series."""
    out, before = {}, None
    for i, t in enumerate(sorted(closes)):
        frame = [Fraction(repr(closes[u])) for u in sorted(closes)[max(0, i - period + 1) : i + 1]]
        mean = sum(frame) / len(frame)
        side = (frame[-1] > mean) - (frame[-1] < mean)
        crossed = before is not None and ((side > 0 and before <= 0) or (side < 0 and before >= 0))
        out[t] = (("BUY" if side > 0 else "SELL") if crossed else None, closes[t], float(sum(frame)) / len(frame))
        before = side
    return out


def expected_notices(bars):
    answers = defaultdict(dict)
    for r in sorted(bars, key=lambda r: r["pos"]):
        if r["datetime"] is not None:
            answers[r["fetched_at"], r["payload_id"], r["ticker"]][r["datetime"]] = r["close"]
    series, known, out = defaultdict(dict), defaultdict(dict), set()
    for (fetched, payload, ticker), reported in sorted(answers.items()):
        series[ticker].update(reported)
        now = alerts(series[ticker])
        for t, (alert, close, mean) in now.items():
            old = known[ticker].get(t, (None,))[0]
            if alert != old:
                out.add((ticker, t, payload, fetched, alert, old, close, mean))
        known[ticker] = now
    return out


@pytest.mark.parametrize("polls", [1, 3])
def test_notices_after_every_answer(spark, odd, tmp_path, polls):
    payloads = tables.quote_payloads(spark, odd)
    times = sorted({r[0] for r in payloads.select("fetched_at").collect()})
    cuts = [times[len(times) * i // polls] for i in range(polls)] + [None]
    for i in range(polls):
        later = F.col("fetched_at") >= cuts[i]
        part = payloads.filter(later if cuts[i + 1] is None else later & (F.col("fetched_at") < cuts[i + 1]))
        QS.record_poll(part, str(tmp_path / "polls"), i + 1)
        # each call starts a new query, which goes on from the last one's checkpoint
        got = streams.run_alert_notices(spark, str(tmp_path / "polls"), str(tmp_path / "out"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) > 0 and set(rows) == expected_notices(FJ.clean_bars(spark, odd).collect())
    assert any(r[4] is None for r in rows)
    last = {}
    for r in sorted(rows, key=lambda r: (r[3], r[2])):
        last[r[0], r[1]] = r[4]
    final = {(r["ticker"], r["datetime"]): r["status"] for r in FJ.history_signals(spark, odd).filter("status IN ('BUY', 'SELL')").collect()}
    assert {k: v for k, v in last.items() if v} == final
    again = streams.run_alert_notices(spark, str(tmp_path / "polls"), str(tmp_path / "out"))
    assert again.count() == len(rows)


def test_live_polls_are_counted_by_the_clock(monkeypatch):
    clock = [120.0]
    monkeypatch.setattr(QS.time, "time", lambda: clock[0])
    # a made-up vendor answer and token
    reader = QS._StreamReader({"tickers": "AAA3,BBB3", "every": "60"}, lambda t, o: (None, None, f"failed: token=secret&t={t}"))
    start = reader.latestOffset()
    assert reader.partitions(start, reader.latestOffset()) == []
    clock[0] = 185.0
    asked = reader.partitions(start, reader.latestOffset())
    rows = [r for p in asked for r in reader.read(p)]
    assert [(r[1], r[6]) for r in rows] == [("AAA3", "failed: token=***&t=AAA3"), ("BBB3", "failed: token=***&t=BBB3")]


def test_live_request_path(monkeypatch):
    """The address, the answer and the failure of a request, with a stand-in for the network."""
    import io
    import urllib.error
    import urllib.request

    asked = []

    class Answer(io.BytesIO):
        status = 200

    def urlopen(url, timeout):
        asked.append((url, timeout))
        if "BAD3" in url:
            raise urllib.error.HTTPError(url, 429, "Too Many Requests", None, io.BytesIO(b"slow down"))
        return Answer(b'{"historicalData": []}')

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    # a made-up token
    options = {"base_url": "https://quotes.invalid/{ticker}", "token": "secret", "timeout": "3", "wait": "0", "retries": "1"}
    assert QS.http_fetch("AA 3", options) == (200, '{"historicalData": []}', None)
    assert asked == [("https://quotes.invalid/AA%203?token=secret&interval=30m&range=5d&historical=true", 3.0)]
    reader = QS._Reader(options | {"tickers": "BAD3"}, QS.http_fetch)
    (row,) = reader.read(reader.partitions()[0])
    assert row[3:6] == (2, 429, "slow down") and "token=***" in row[6] and "secret" not in row[6]
