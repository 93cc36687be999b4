"""The crossover rule on small hand-computed series.

Bars are 30 minutes apart from 2025-11-27 13:00 and loaded in reverse order,
all series in one table, which also checks sorting and that series never
affect each other.
"""

import datetime as dt
import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from crossmark.operators import signals as S
from crossmark.schemas import BAR_SCHEMA

START = dt.datetime(2025, 11, 27, 13, 0)
NAN = float("nan")

CASES = {
    "CROSS": ([10, 11, 9, 9, 12, 12], [10, 10.5, 10, 9.75, 10.2, 10.5], ["HOLD", "BUY", "SELL", "HOLD", "BUY", "NEUTRO"]),
    "ONE": ([10], [10], ["NEUTRO"]),
    "LAST": ([10, 9], [10, 9.5], ["HOLD", "SELL"]),
    "TOUCH": ([10, 12, 11, 13], [10, 11, 11, 11.5], ["HOLD", "BUY", "HOLD", "BUY"]),
    "NULLS": ([10, None, 12, NAN, 8], [10, 11, 10], ["HOLD", "BUY", "SELL"]),
    "FLAT": ([32.28] * 25, [32.28] * 25, ["HOLD"] * 24 + ["NEUTRO"]),
    "TIE": ([0.1, 0.3, 0.2, 0.4], [0.1, 0.2, 0.2, 0.25], ["HOLD", "BUY", "HOLD", "BUY"]),
    "CUT": ([9, 9, 12, 12], [9, 9, 10, 10.5], ["HOLD", "HOLD", "BUY", "NEUTRO"]),
}


def _bars(spark, series: dict, gap_after: dict | None = None):
    rows = []
    for ticker, closes in series.items():
        t = START
        for i, c in enumerate(closes):
            if gap_after and ticker in gap_after and i == gap_after[ticker]:
                t += dt.timedelta(days=3)
            rows.append((ticker, t, 1.0, 2.0, 0.5, None if c is None else float(c), 100))
            t += dt.timedelta(minutes=30)
    rows.reverse()
    return spark.createDataFrame(rows, BAR_SCHEMA)


@pytest.fixture(scope="module")
def labelled(spark):
    series = {k: v[0] for k, v in CASES.items()}
    series["RAMP"] = list(range(1, 23))
    series["GAP"] = [10, 11, 9, 9, 12, 12]
    out = S.label(_bars(spark, series, {"GAP": 3})).orderBy("ticker", "datetime").collect()
    by = {}
    for r in out:
        by.setdefault(r["ticker"], []).append(r)
    return by


@pytest.mark.parametrize("ticker", list(CASES))
def test_hand_computed(labelled, ticker):
    _, mms, status = CASES[ticker]
    rows = labelled[ticker]
    assert [r["status"] for r in rows] == status
    assert all(math.isclose(r["mms"], m, rel_tol=1e-9) for r, m in zip(rows, mms))
    assert len(rows) == len(mms)


def test_ramp_slides(labelled):
    rows = labelled["RAMP"]
    assert [round(r["mms"], 9) for r in rows[19:]] == [10.5, 11.5, 12.5]
    assert [r["status"] for r in rows] == ["HOLD", "BUY"] + ["HOLD"] * 19 + ["NEUTRO"]


def test_gap_changes_nothing(labelled):
    assert [r["status"] for r in labelled["GAP"]] == [r["status"] for r in labelled["CROSS"]]
    assert [r["mms"] for r in labelled["GAP"]] == [r["mms"] for r in labelled["CROSS"]]


def test_full_window_ramp(spark):
    rows = S.label(_bars(spark, {"RAMP": list(range(1, 23))}), min_periods=20).orderBy("datetime").collect()
    assert all(r["mms"] is None for r in rows[:19])
    assert [r["status"] for r in rows] == ["HOLD"] * 21 + ["NEUTRO"]


def _model(closes, period=20):
    """The rule with exact fractions, for property tests."""
    c = [Fraction(str(x)) for x in closes]
    mms, side, out = [], [], []
    for i in range(len(c)):
        frame = c[max(0, i - period + 1): i + 1]
        m = sum(frame) / len(frame)
        mms.append(m)
        side.append((c[i] > m) - (c[i] < m))
    for i in range(len(c)):
        if i > 0 and side[i] > 0 and side[i - 1] <= 0:
            out.append("BUY")
        elif i > 0 and side[i] < 0 and side[i - 1] >= 0:
            out.append("SELL")
        elif i == len(c) - 1:
            out.append("NEUTRO")
        else:
            out.append("HOLD")
    return [float(m) for m in mms], out


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.integers(min_value=1, max_value=400).map(lambda v: v / 100), min_size=1, max_size=45),
    st.integers(min_value=1, max_value=8),
)
def test_matches_exact_model(spark, closes, period):
    rows = S.label(_bars(spark, {"X": closes}), period).orderBy("datetime").collect()
    mms, status = _model(closes, period)
    assert [r["status"] for r in rows] == status
    assert all(math.isclose(r["mms"], m, rel_tol=1e-12) for r, m in zip(rows, mms))


def test_closes_are_not_rounded(spark):
    """Small steps are seen, and closes outside the exact range neither fail nor vanish."""
    start = dt.datetime(2026, 3, 2, 13)
    closes = {"A": [1.0000001, 1.0000004], "B": [2e12, 1e12], "C": [1e20, 3e20, 1e-15]}
    rows = [(t, start + dt.timedelta(minutes=30 * i), c) for t, cs in closes.items() for i, c in enumerate(cs)]
    bars = spark.createDataFrame(rows, "ticker string, datetime timestamp_ntz, close double")
    got = [(r["ticker"], r["status"], r["mms"]) for r in S.label(bars).orderBy("ticker", "datetime").collect()]
    assert [g[1] for g in got] == ["HOLD", "BUY", "HOLD", "SELL", "HOLD", "BUY", "SELL"]
    assert got[1][2] == 1.00000025 and got[3][2] == 1.5e12 and got[5][2] == 2e20
