"""Alert notices from polled quotes: each BUY or SELL is announced once, and withdrawn when later quotes undo it.

Per ticker, Spark's state store keeps the closes of all its bars and the alerts given so
far. An answer replaces the bars it reports. Labels can change only from the first changed
bar to ``period`` bars after the last, so only those are looked at again.

Answers take effect in the order they were fetched in. Polls come one after another, so each
micro-batch holds later answers than the one before; within it they are sorted.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crossmark.functions import epoch_ntz
from crossmark.schemas import BUY, SELL
from crossmark.sources import payloads as P

_NOTICE = "ticker string, time long, payload_id long, fetched long, status string, prev_status string, close double, mms double"
_STATE = "times array<long>, closes array<double>, alerts array<string>"


class Series:
    """One ticker's bars: closes and alerts by bar time."""

    def __init__(self, period: int, times: list[int], closes: list[float], alerts: list[str | None]):
        self.period, self.times = period, list(times)
        self.close = dict(zip(times, closes))
        self.alert = dict(zip(times, alerts))

    def _frame(self, i: int) -> tuple[int, float]:
        """The exact sign of ``close - mean`` of bar ``i``, and the mean."""
        closes = [Fraction(repr(self.close[t])) for t in self.times[max(0, i - self.period + 1) : i + 1]]
        total, n = sum(closes), len(closes)
        return (closes[-1] * n > total) - (closes[-1] * n < total), float(total) / n

    def take(self, reported: dict[int, float]) -> Iterator[tuple[int, str | None, str | None, float, float]]:
        """Take over the bars of one answer; gives ``time, alert, alert before, close, mean`` where the alert changes."""
        changed = [t for t, close in reported.items() if self.close.get(t) != close]
        if not changed:
            return
        for t in changed:
            if t not in self.close:
                insort(self.times, t)
            self.close[t] = reported[t]
        first = bisect_left(self.times, min(changed))
        end = min(len(self.times), bisect_left(self.times, max(changed)) + self.period + 1)
        before = self._frame(first - 1)[0] if first else None
        for i in range(first, end):
            t, (side, mean) = self.times[i], self._frame(i)
            crossed = before is not None and side != 0 and before * side <= 0
            alert, old = (BUY if side > 0 else SELL) if crossed else None, self.alert.get(t)
            if alert != old:
                yield t, alert, old, self.close[t], mean
            self.alert[t], before = alert, side


def _notices(period: int):
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        series = Series(period, *(state.get if state.exists else ([], [], [])))
        bars = pd.concat(batches).sort_values(["fetched", "payload_id", "pos"])
        out = []
        for (fetched, payload), answer in bars.groupby(["fetched", "payload_id"]):
            reported = dict(zip(answer["time"].tolist(), answer["close"].tolist()))
            out += [(key[0], t, payload, fetched, *rest) for t, *rest in series.take(reported)]
        times = series.times
        state.update((times, [series.close[t] for t in times], [series.alert.get(t) for t in times]))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in _NOTICE.split(", ")])

    return follow


def alert_notices(answers: DataFrame, period: int = 20) -> DataFrame:
    """The notices that a stream of ``quotes`` answers gives rise to, to be appended to a table."""
    payloads = answers.withColumnRenamed("request", "payload_id").withColumn("run_id", F.lit(None).cast("long"))
    bars = P.clean(P.flatten(P.classify(payloads))).filter(F.col("datetime").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", epoch_ntz(), F.col("datetime"))
    notices = (
        bars.select("ticker", "payload_id", F.unix_micros("fetched_at").alias("fetched"), "pos", micros.alias("time"), "close")
        .groupBy("ticker")
        .applyInPandasWithState(_notices(period), _NOTICE, _STATE, "append", GroupStateTimeout.NoTimeout)
    )
    return notices.select(
        "ticker",
        F.timestamp_add("MICROSECOND", F.col("time"), epoch_ntz()).alias("datetime"),
        "payload_id",
        F.timestamp_micros("fetched").alias("fetched_at"),
        "status", "prev_status", "close", "mms",
    )
