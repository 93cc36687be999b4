"""The quote source with an injected fetch, and readers of saved files."""

import sys

import pytest
from pyspark import cloudpickle

from crossmark.operators import signals as S
from crossmark.sources import files
from crossmark.sources import payloads as P
from crossmark.sources import quote_source as QS

# made-up vendor responses for the test
BODIES = {
    "AAA3": '{"historicalData":[{"date":1764248400,"open":10,"high":11,"low":9,"close":10.5,"volume":100.0,"extra":1},'
    '{"date":1764250200,"open":10.5,"high":10.5,"low":10.5,"close":null,"volume":7}]}',
    "BBB3": '{"historicalData":[]}',
}


def fake_fetch(ticker, options):
    if ticker in BODIES:
        return 200, BODIES[ticker], None
    # made-up token in a failed request's error text
    return None, None, f"ConnectionError: https://quotes.invalid/{ticker}?token=secret123&interval=30m"


class FakeQuotes(QS.QuoteSource):
    fetch = staticmethod(fake_fetch)

    @classmethod
    def name(cls):
        return "fakequotes"


def test_quote_source_fetches_each_ticker_once(spark):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    QS.install(spark, FakeQuotes)
    df = (
        spark.read.format("fakequotes")
        .option("tickers", "AAA3,BBB3,CCC3")
        .option("partitions", 2)
        .load()
    )
    rows = {r["ticker"]: r for r in df.collect()}
    assert set(rows) == {"AAA3", "BBB3", "CCC3"}
    assert "secret123" not in rows["CCC3"]["error"]
    payloads = df.selectExpr("xxhash64(ticker) AS payload_id", "1L AS run_id", "*")
    classified = P.classify(payloads)
    reasons = {r["ticker"]: r["reason"] for r in classified.collect()}
    assert reasons == {"AAA3": None, "BBB3": "no_history", "CCC3": "request_failed"}
    bars = P.flatten(classified).orderBy("pos").collect()
    assert [str(b["datetime"]) for b in bars] == ["2025-11-27 13:00:00", "2025-11-27 13:30:00"]
    assert bars[0]["volume"] == 100 and bars[1]["close"] is None
    assert P.clean(P.flatten(classified)).count() == 1


@pytest.mark.parametrize("ticker", ["XYZW4"])
def test_bar_files_with_given_ticker(spark, tmp_path, ticker):
    (tmp_path / "export.csv").write_text("time,open,high,low,close,volume\n2026-03-02 13:00:00,1,2,0.5,1.5,100\n")
    rows = files.read_bar_files(spark, str(tmp_path), ticker=ticker).collect()
    assert rows[0]["ticker"] == ticker


def test_payload_bodies_are_judged_as_whole_documents(spark):
    # made-up response bodies for the test
    bar = '{"date":1772460000.0,"open":"NaN","high":"2.5","low":NaN,"close":1.5,"volume":1200.0}'
    cases = {
        '{"historicalData":[%s]}' % bar: None,
        ' {"historicalData":[%s]} \n' % bar: None,
        '{"historicalData":[1,2]}': None,
        '{"historicalData":[%s,null,[3]]}' % bar: None,
        '{"historicalData":[%s]} trailing' % bar: "not_json",
        '{"historicalData":[%s]}{}' % bar: "not_json",
        '{"historicalData":[%s],{}}' % bar: "not_json",
        '{"historicalData":[%s]' % bar: "not_json",
        "[]": "not_json",
        "5": "not_json",
        "": "not_json",
        "<html></html>": "not_json",
        "{}": "no_history",
        '{"x":NaN,"historicalData":[]}': "no_history",
        '{"historicalData":null}': "no_history",
        '{"historicalData":{"a":[1]},"y":2}': "no_history",
        '{"historicalData":"text","y":2}': "no_history",
    }
    rows = [(i, 1, "AAA3", None, 200, body, None) for i, body in enumerate(cases)]
    schema = "payload_id long, run_id long, ticker string, fetched_at timestamp, http_status int, body string, error string"
    classified = P.classify(spark.createDataFrame(rows, schema))
    got = {r["body"]: r["reason"] for r in classified.collect()}
    assert got == cases
    bars = {(r["payload_id"], r["pos"]): r for r in P.flatten(classified).collect()}
    assert sorted(bars) == [(0, 0), (1, 0), (2, 0), (2, 1), (3, 0), (3, 1), (3, 2)]
    first = bars[0, 0]
    assert str(first["datetime"]) == "2026-03-02 14:00:00" and first["volume"] == 1200 and first["close"] == 1.5
    assert first["open"] is None and first["high"] is None and first["low"] != first["low"]
    assert bars[2, 0]["datetime"] is None and bars[3, 2]["close"] is None
