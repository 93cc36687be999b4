"""A Spark data source that fetches quote payloads, one request per ticker.

``spark.read.format("quotes")`` splits the watchlist into input partitions, so
many tickers are fetched in parallel by the executors instead of one after
another. Each row is the last response to one request: ``request, ticker,
fetched_at, tries, http_status, body, error``. Failed requests become rows with an
error (access tokens masked), so a run goes on without them. A rate limit (status
429) is retried after a pause. Every read fetches again and may see new prices:
store the result once (see the raw payload ingest) and work from that copy.

Options: ``tickers`` (comma-separated), ``base_url`` (``{ticker}`` is
replaced), ``token``, ``interval`` (default ``30m``), ``range`` (default
``5d``), ``timeout`` seconds (default 10), ``retries`` of a rate limit (default 1),
``wait`` seconds before each (default 1) and ``partitions`` (default: one per
ticker). With ``recorded``, a folder written by :func:`record`, the answers come from
there instead of the network. Other transports subclass :class:`QuoteSource` with their
own ``fetch`` and another ``name``; the class travels to the executors with
the reader.

``spark.readStream.format("quotes")`` polls all tickers again every ``every`` seconds (default
60). Its offset is the number of the poll, counted by the clock, so a query that was stopped goes on with the
next poll. With ``recorded``, a folder of polls written by :func:`record_poll`, it gives those answers
with their own ids and times, each poll once.
"""

from __future__ import annotations

import datetime as dt
import re
import time
from collections.abc import Callable, Iterator
from itertools import count, groupby

import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

SCHEMA = "request long, ticker string, fetched_at timestamp, tries int, http_status int, body string, error string"
RATE_LIMIT = 429
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

Fetch = Callable[[str, dict], tuple[int | None, str | None, str | None]]

_TOKEN = re.compile(r"""token=[^&\s"']+""", re.ASCII)


def _mask(text: str | None) -> str | None:
    return None if text is None else _TOKEN.sub("token=***", text)


def http_fetch(ticker: str, options: dict) -> tuple[int | None, str | None, str | None]:
    """GET ``base_url`` for one ticker; returns ``(status, body, error)``."""
    import urllib.error
    import urllib.parse
    import urllib.request

    url = options["base_url"].replace("{ticker}", urllib.parse.quote(ticker))
    params = {
        "token": options.get("token", ""),
        "interval": options.get("interval", "30m"),
        "range": options.get("range", "5d"),
        "historical": "true",
    }
    full = url + "?" + urllib.parse.urlencode(params)
    try:
        with urllib.request.urlopen(full, timeout=float(options.get("timeout", 10))) as resp:
            return resp.status, resp.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", "replace") if e.fp else None
        return e.code, body, f"{e.code} {e.reason} for url: {full}"
    except Exception as e:  # any transport failure becomes an error row
        return None, None, f"{type(e).__name__}: {e}"


class _Tickers(InputPartition):
    def __init__(self, tickers: list[str]):
        self.tickers = tickers


class _Recorded(InputPartition):
    def __init__(self, path: str):
        self.path = path


def record(payloads: DataFrame, path: str, retries: int) -> None:
    """Store the answers that a replay of ``payloads`` gives to each request, in the order given.

    A request is a run and a ticker. It first gets its run's earliest answer; each
    retry of a rate limit gets the ticker's next one, whatever its run. Only ids are
    ordered by ticker; the bodies join afterwards.
    """
    in_turn = Window.partitionBy("ticker").orderBy("fetched_at", "payload_id")
    following = F.collect_list(F.struct("payload_id", F.coalesce("http_status", F.lit(0)).alias("status")))
    first = Window.partitionBy("run_id", "ticker").orderBy("fetched_at", "payload_id")
    asked = (
        payloads.select("run_id", "ticker", "fetched_at", "payload_id", "http_status")
        .withColumn("answers", following.over(in_turn.rowsBetween(0, retries)))
        .withColumn("nth", F.row_number().over(first))
        .filter("nth = 1")
        .select(F.col("run_id").alias("request"), "ticker", "answers", F.posexplode("answers").alias("turn", "answer"))
        .filter(F.forall(F.slice("answers", F.lit(1), F.col("turn")), lambda a: a["status"] == RATE_LIMIT))
        .select("request", "ticker", "turn", "answer.payload_id")
    )
    answers = asked.join(payloads.select("payload_id", "http_status", "body", "error"), "payload_id").drop("payload_id")
    answers.repartition("request", "ticker").sortWithinPartitions("request", "ticker", "turn").write.parquet(path)


def _recorded_requests(path: str) -> Iterator[tuple[int, str, Iterator[tuple]]]:
    """Each request of one recorded file with its answers."""
    files, name = fs.FileSystem.from_uri(path)
    with files.open_input_file(name) as source:
        batches = pq.ParquetFile(source).iter_batches(64, columns=["request", "ticker", "http_status", "body", "error"])
        rows = (row for batch in batches for row in batch.to_pylist())
        for (request, ticker), group in groupby(rows, lambda r: (r["request"], r["ticker"])):
            yield request, ticker, ((r["http_status"], r["body"], r["error"]) for r in group)


def record_poll(payloads: DataFrame, path: str, number: int) -> None:
    """Store ``payloads`` as poll ``number`` (from 1) of the polls under ``path``; later polls hold later answers."""
    fetched = F.unix_micros("fetched_at").alias("fetched")
    answers = payloads.select(F.col("payload_id").alias("request"), "ticker", fetched, "http_status", "body", "error")
    answers.write.mode("overwrite").parquet(f"{path}/{number:09d}")


class _Reader(DataSourceReader):
    def __init__(self, options: dict, fetch: Fetch):
        self.options = dict(options)
        self.tickers = [t.strip() for t in self.options.get("tickers", "").split(",") if t.strip()]
        self.fetch = fetch

    def partitions(self):
        if "recorded" in self.options:
            files, folder = fs.FileSystem.from_uri(self.options["recorded"])
            found = files.get_file_info(fs.FileSelector(folder))
            return [_Recorded(f"{self.options['recorded']}/{f.base_name}") for f in found if f.extension == "parquet"]
        n = max(1, min(len(self.tickers), int(self.options.get("partitions", len(self.tickers)))))
        return [_Tickers(self.tickers[i::n]) for i in range(n)]

    def _requests(self, partition: InputPartition) -> Iterator[tuple[int | None, str, Iterator[tuple]]]:
        if isinstance(partition, _Recorded):
            return _recorded_requests(partition.path)
        return ((None, t, (self.fetch(t, self.options) for _ in count())) for t in partition.tickers)

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        retries, wait = int(self.options.get("retries", 1)), float(self.options.get("wait", 1))
        for request, ticker, answers in self._requests(partition):
            tries, last = 1, next(answers)
            while last[0] == RATE_LIMIT and tries <= retries:
                time.sleep(wait)
                again = next(answers, None)
                if again is None:
                    break
                tries, last = tries + 1, again
            status, body, error = last
            yield request, ticker, dt.datetime.now(dt.timezone.utc), tries, status, body, _mask(error)


class _StreamReader(_Reader, DataSourceStreamReader):
    """Polls the tickers again and again, or gives recorded polls."""

    def initialOffset(self) -> dict:
        return {"poll": 0}

    def latestOffset(self) -> dict:
        if "recorded" not in self.options:
            return {"poll": int(time.time() // float(self.options.get("every", 60)))}
        files, folder = fs.FileSystem.from_uri(self.options["recorded"])
        found = files.get_file_info(fs.FileSelector(folder, allow_not_found=True, recursive=True))
        return {"poll": max((int(f.path.split("/")[-2]) for f in found if f.base_name == "_SUCCESS"), default=0)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if "recorded" not in self.options:
            return super().partitions() if end["poll"] > start["poll"] else []
        files, folder = fs.FileSystem.from_uri(self.options["recorded"])
        polls = (f"{number:09d}" for number in range(start["poll"] + 1, end["poll"] + 1))
        found = ((poll, f) for poll in polls for f in files.get_file_info(fs.FileSelector(f"{folder}/{poll}", allow_not_found=True)))
        return [_Recorded(f"{self.options['recorded']}/{poll}/{f.base_name}") for poll, f in found if f.extension == "parquet"]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if not isinstance(partition, _Recorded):
            yield from super().read(partition)
            return
        files, name = fs.FileSystem.from_uri(partition.path)
        with files.open_input_file(name) as source:
            for batch in pq.ParquetFile(source).iter_batches(64):
                for r in batch.to_pylist():
                    fetched_at = _EPOCH + dt.timedelta(microseconds=r["fetched"])
                    yield r["request"], r["ticker"], fetched_at, 1, r["http_status"], r["body"], _mask(r["error"])


class QuoteSource(DataSource):
    """``format("quotes")``: one vendor response per requested ticker."""

    @classmethod
    def name(cls) -> str:
        return "quotes"

    fetch: Fetch = staticmethod(http_fetch)

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options, type(self).fetch)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(self.options, type(self).fetch)


def install(spark, source: type[QuoteSource] = QuoteSource) -> None:
    """Register ``source`` (by default the ``quotes`` format) with a session."""
    import sys

    from pyspark import cloudpickle

    # Readers travel to the Python workers by value, so executors need no copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(source)
