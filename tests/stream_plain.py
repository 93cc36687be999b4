"""Direct readings of the streaming rules, for tests."""

from __future__ import annotations

from fractions import Fraction


def accepted_payload_bars(clean_rows, period: int = 20):
    """Accept bars payload by payload and label them, last row HOLD.

    ``clean_rows`` are dicts of clean payload bars with a non-null datetime.
    Returns ``{(ticker, datetime): (mms, status)}``.
    """
    rows = sorted(clean_rows, key=lambda r: (r["fetched_at"], r["payload_id"], r["datetime"], r["pos"]))
    last, series = {}, {}
    for r in rows:
        t = r["ticker"]
        if t in last and r["datetime"] <= last[t]:
            continue
        last[t] = r["datetime"]
        series.setdefault(t, []).append(r)
    out = {}
    for t, bars in series.items():
        closes = [Fraction(repr(b["close"])) for b in bars]
        prev_side = None
        for i, b in enumerate(bars):
            frame = closes[max(0, i - period + 1): i + 1]
            m = sum(frame) / len(frame)
            side = (closes[i] > m) - (closes[i] < m)
            if prev_side is not None and side > 0 and prev_side <= 0:
                status = "BUY"
            elif prev_side is not None and side < 0 and prev_side >= 0:
                status = "SELL"
            else:
                status = "HOLD"
            out[(t, b["datetime"])] = (float(m), status)
            prev_side = side
    return out
