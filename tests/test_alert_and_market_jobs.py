"""Alerts, the dashboard, market breadth, backtests over time and the merged vendors."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from crossmark.operators import signals as S
from crossmark.plans import alerts as A
from crossmark.plans import market as M


def at(day, hour=13, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def test_an_alert_goes_to_the_lists_that_held_the_ticker_when_its_bar_ended(spark):
    # made-up alerts and watchlists
    alerts = spark.createDataFrame(
        [("AAA3", at(2), "BUY", 2.0, 1.0), ("BBB3", at(2), "SELL", 1.0, 2.0)],
        "ticker string, datetime timestamp_ntz, status string, close double, mms double",
    )
    end = dt.datetime(2026, 3, 2, 13, 30, tzinfo=dt.timezone.utc)
    tick = dt.timedelta(microseconds=1)
    entries = spark.createDataFrame(
        [
            ("added as it fires", " aaa3 ", end, None),
            ("added too late", "AAA3", end + tick, None),
            ("removed as it fires", "AAA3", end - tick, end),
            ("removed later", "AAA3", end - tick, end + tick),
            ("twice", "AAA3", end - tick, None),
            ("twice", "aaa3", end - tick, None),
            ("no such ticker", "", end, None),
        ],
        "list_name string, ticker string, added_at timestamp, removed_at timestamp",
    )
    got = sorted((r["list_name"], r["ticker"]) for r in A.deliver(alerts, entries).collect())
    assert got == [("added as it fires", "AAA3"), ("removed later", "AAA3"), ("twice", "AAA3")]


def test_each_desk_has_a_csv_folder_of_its_own(spark, sf0001, tmp_path):
    sent = A.desk_alerts(spark, sf0001, str(tmp_path)).collect()
    written = spark.read.option("header", True).csv(str(tmp_path / "desks"))
    assert written.count() == len(sent) > 0
    assert {r[0] for r in written.select("list_name").distinct().collect()} == {r["list_name"] for r in sent}


def growth(bars):
    """Growth, and whether a trade is open, after trading ``(status, close)`` pairs in turn."""
    start, total = None, 1.0
    for status, close in bars:
        if status == "BUY" and start is None:
            start = close
        elif status == "SELL" and start is not None:
            total, start = total * close / start, None
    return total * (bars[-1][1] / start if start is not None else 1.0) if bars else 1.0


def test_portfolio_follows_every_share(spark, sf001):
    series = defaultdict(list)
    for r in M.signals(spark, sf001).orderBy("datetime").collect():
        series[r["ticker"]].append(r)
    peak, days = 1.0, sorted({r["datetime"].date() for bars in series.values() for r in bars})
    got = {r["day"]: r for r in M.portfolio_backtest(spark, sf001).collect()}
    assert sorted(got) == days
    for day in days:
        worth, hold, held = [], [], 0
        for bars in series.values():
            past = [(r["status"], r["close"]) for r in bars if r["datetime"].date() <= day]
            worth.append(growth(past))
            hold.append(past[-1][1] / past[0][1] if past else 1.0)
            held += ([s for s, _ in past if s in ("BUY", "SELL")] or [None])[-1] == "BUY"
        value = math.fsum(worth) / len(worth)
        peak = max(peak, value)
        row = got[day]
        assert math.isclose(row["value"], value) and math.isclose(row["hold_value"], math.fsum(hold) / len(hold))
        assert math.isclose(row["of_peak"], value / peak) and row["held"] == held


def test_walk_forward_chooses_on_the_week_before(spark, sf001):
    weeks = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for r in M.multi_period_signals(spark, sf001).orderBy("datetime").collect():
        day = r["datetime"].date()
        weeks[r["ticker"]][day - dt.timedelta(days=day.weekday())][r["period"]].append((r["status"], r["close"]))
    expected = {}
    for ticker, by_week in weeks.items():
        for before, now in zip(sorted(by_week), sorted(by_week)[1:]):
            past = {p: growth(bars) for p, bars in by_week[before].items()}
            best = max(past.values())
            tied = [p for p in (20, 10, 50) if (best - past[p]) / best < 1e-9]
            bars = by_week[now][tied[0]]
            expected[ticker, now] = (tied[0], past[tied[0]], growth(bars), bars[-1][1] / bars[0][1])
    rows = M.walk_forward_backtest(spark, sf001).collect()
    assert len(rows) == len(expected) and len({r["period"] for r in rows}) > 1
    for r in rows:
        period, *figures = expected[r["ticker"], r["week"]]
        assert r["period"] == period and all(map(math.isclose, (r["past_growth"], r["growth"], r["hold_growth"]), figures))
