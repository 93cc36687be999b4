"""Signal outcomes against a plain walk over each ticker's labelled bars."""

from crossmark.plans import market as M


def test_outcomes_look_k_bars_ahead(spark, sf0001):
    series: dict[str, list] = {}
    for r in M.signals(spark, sf0001).orderBy("ticker", "datetime").collect():
        series.setdefault(r["ticker"], []).append(r)
    expected = set()
    for ticker, bars in series.items():
        for i, b in enumerate(bars):
            if b["status"] in ("BUY", "SELL"):
                later = bars[i + 5] if i + 5 < len(bars) else None
                moved = (later["close"] - b["close"]) / b["close"] if later else None
                expected.add((ticker, b["datetime"], b["status"], b["close"], later and later["datetime"], later and later["close"], moved))
    got = M.signal_outcomes(spark, sf0001).collect()
    assert len(got) == len(expected) > 0 and {tuple(r) for r in got} == expected
