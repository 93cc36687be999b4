"""Final 30-minute bars and their labels from a stream of trade prints.

A print counts only when it arrives before its bucket's end plus the allowed
lateness; later prints are left out (they are the late prints of the batch
report). A bar is final, and emitted once, when the stream has seen a print
received at or after that deadline: no counted print can follow.

Each micro-batch is handled with ``foreachBatch`` as distributed DataFrame
work. It stages its counted prints, in a table partitioned by the day of
their bucket's deadline and by micro-batch, and then emits the bars that have become
final. While a backlog of files is read, the earliest receive time in its unread files
(:class:`Backlog`) holds back the bars that those files can still change. Bars and labels thus
appear micro-batch by micro-batch, and yet files can come in any order. The
bars emitted are those whose deadline lies between the last emission's limit and the
present one. They are built from the staged prints of those deadlines alone: partition
pruning on the day and row-group pruning on the deadline keep the work
proportional to the prints of the bars it closes. Repeating a micro-batch or an
emission after a stop overwrites the same partitions with the same rows. No
ticker or bucket is ever held in one task's state, so a hot ticker costs no more
than its partial aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossmark.functions import bucket_start, epoch_ntz
from crossmark.operators import bars as B
from crossmark.operators import ticks as TK

from crossmark.schemas import BAR_COLUMNS, BAR_SCHEMA
from crossmark.session import list_names, path_exists, read_text, write_text
from crossmark.streaming.appended import AppendedSignals

_US = 1_000_000
#: Width of the staging partitions, in deadline microseconds (one day).
_CELL_US = 86_400 * _US

_EPOCH_FIELD = T.StructField("epoch", T.IntegerType())
_STAGED_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("_deadline", T.LongType()),
        T.StructField("_cell", T.LongType()),
        _EPOCH_FIELD,
    ]
)
#: ``step`` 0 holds the bars an emission closed, 1 those its feed close emitted.
_STEP_FIELD = T.StructField("step", T.IntegerType())
_SCHEMAS = {
    "staged": _STAGED_SCHEMA,
    "bars": T.StructType(BAR_SCHEMA.fields + [_EPOCH_FIELD, _STEP_FIELD]),
}


def deadline_micros(lateness: dt.timedelta | None, minutes: int = 30) -> F.Column:
    """Epoch microseconds of a print's bucket end plus ``lateness`` (None: never)."""
    end = F.timestamp_diff("MICROSECOND", epoch_ntz(), bucket_start("ts", minutes)) + F.lit(minutes * 60 * _US)
    if lateness is None:
        return F.lit(None).cast("long")
    return end + F.lit(int(lateness.total_seconds() * _US))


def counted(prints: DataFrame, lateness: dt.timedelta | None) -> DataFrame:
    """Prints that arrived within the allowed lateness, with their ``_deadline``."""
    d = deadline_micros(lateness)
    rows = prints.select(*TK.TICK_COLUMNS, d.alias("_deadline"))
    if lateness is None:
        return rows
    return rows.filter(F.unix_micros("received_at") < F.col("_deadline"))


class Backlog:
    """The files of a stream that waited when it started, each with its earliest receive time.

    The list is as long as the list of files that the stream itself keeps. Prints of files that
    come later are taken to be received after those that are there already.
    """

    #: The column of the stream that names each row's file.
    FILE = "_file"

    def __init__(self, prints: DataFrame):
        """``prints``: the stored rows that the stream is going to read, with their :attr:`FILE`."""
        first = prints.groupBy(self.FILE).agg(F.min(F.unix_micros("received_at")).alias("first"))
        self.first = {row[self.FILE]: row["first"] for row in first.collect()}

    def limit(self, read: set[str], latest: int | None) -> int | None:
        """Up to which deadline bars are final, with files ``read`` and ``latest`` the latest receive time so far."""
        waiting = [t for name, t in self.first.items() if name not in read and t is not None]
        return latest if latest is None else min([latest, *waiting])


class TickBarSink:
    """``foreachBatch`` handler that stages counted prints and emits final bars.

    Folder layout under ``path``: ``staged/_cell=<day>/epoch=<n>`` (counted
    prints), ``marks/<n>`` (the latest receive time in micro-batch ``n``, in epoch
    microseconds), ``files/<n>`` (the files it read, if there is a backlog), ``bars/epoch=<n>/step=0`` (bars emitted after micro-batch
    ``n``), ``settled/<n>`` (up to which deadline bars are emitted by then),
    ``bars/epoch=<n>/step=1`` and ``closes/<n>`` (the same for the close of the
    feed) and, with ``period`` set, the labels.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lateness: dt.timedelta | None,
        period: int | None = None,
        backlog: Backlog | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.lateness = lateness
        self.labels = None if period is None else AppendedSignals(spark, path, period)
        self.backlog = backlog
        self.read_files = {
            name
            for n in (self._epochs("files") if backlog else [])
            for name in (read_text(spark, f"{self.path}/files/{n:012d}") or "").splitlines()
        }

    def _write(
        self, df: DataFrame, name: str, epoch: int, by: tuple[str, ...] = ("epoch", "step"), step: int = 0
    ) -> None:
        cols = [f.name for f in _SCHEMAS[name].fields if f.name not in ("epoch", "step")]
        if "step" in by:
            df = df.withColumn("step", F.lit(step))
            cols.append("step")
        (
            df.select(*cols).withColumn("epoch", F.lit(epoch))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*by)
            .parquet(f"{self.path}/{name}")
        )

    def _read(self, name: str, before: int | None = None) -> DataFrame | None:
        p = f"{self.path}/{name}"
        if not path_exists(self.spark, p):
            return None
        df = self.spark.read.schema(_SCHEMAS[name]).parquet(p)
        return df if before is None else df.filter(F.col("epoch") < before)

    def _mark_path(self, epoch: int) -> str:
        return f"{self.path}/marks/{epoch:012d}"

    def _value(self, folder: str, epoch: int) -> int | None:
        text = read_text(self.spark, f"{self.path}/{folder}/{epoch:012d}")
        return int(text) if text else None

    def _epochs(self, folder: str) -> list[int]:
        return sorted(int(n) for n in list_names(self.spark, f"{self.path}/{folder}") if n.isdigit())

    def _record(self, folder: str, epoch: int, value: int | None) -> None:
        # a small file, written through the file system without a Spark job
        write_text(self.spark, f"{self.path}/{folder}/{epoch:012d}", "" if value is None else str(value))

    def _latest(self, folder: str, epochs: list[int]) -> int | None:
        return max((v for n in epochs if (v := self._value(folder, n)) is not None), default=None)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        staged = counted(batch, self.lateness).withColumn("_cell", F.floor(F.col("_deadline") / _CELL_US))
        self._write(staged.sortWithinPartitions("_cell", "_deadline"), "staged", epoch, by=("_cell", "epoch"))
        # one pass over the micro-batch tells its files and its latest receive time
        by = [Backlog.FILE] if self.backlog else []
        latest = batch.groupBy(*by).agg(F.max(F.unix_micros("received_at")).alias("latest")).collect()
        if self.backlog:
            files = {row[Backlog.FILE] for row in latest}
            write_text(self.spark, f"{self.path}/files/{epoch:012d}", "\n".join(sorted(files)))
            self.read_files |= files
        self._record("marks", epoch, max((row["latest"] for row in latest if row["latest"] is not None), default=None))
        if self.backlog:
            self.settle()

    def settle(self) -> None:
        """Emit the bars that are final by now; doing it again changes nothing."""
        last = self.last_epoch()
        settled = [n for n in self._epochs("settled") if n < last]
        if last < 0 or last in self._epochs("settled"):
            return
        emitted = [v for f in ("settled", "closes") if (v := self._latest(f, [n for n in self._epochs(f) if n < last][-1:])) is not None]
        low = max(emitted, default=None)
        high = self._latest("marks", self._epochs("marks") if self.backlog else [n for n in self._epochs("marks") if not settled or n > settled[-1]])
        if self.backlog:
            high = self.backlog.limit(self.read_files, high)
        high = max((v for v in (low, high) if v is not None), default=None)
        self._emit(last, low, high)
        self._record("settled", last, high)

    def _emit(self, epoch: int, low: int | None, high: int | None, final: bool = False) -> int | None:
        """Write the bars whose deadline is in ``(low, high]`` (after ``low`` when ``final``).

        Returns the greatest deadline among the prints read when ``final``.
        """
        staged = self._read("staged")
        if staged is None:
            return None
        d, cell = F.col("_deadline"), F.col("_cell")
        ready = F.lit(True) if low is None else (cell >= low // _CELL_US) & (d > F.lit(low))
        if final:
            ready = ready | d.isNull()
        elif high is None:
            ready = F.lit(False)
        else:
            ready = ready & (cell <= high // _CELL_US) & (d <= F.lit(high))
        prints = staged.filter((F.col("epoch") <= epoch) & ready)
        step = 1 if final else 0
        bars = B.to_bars(TK.clean_trades(prints.select(*TK.TICK_COLUMNS)))
        self._write(bars, "bars", epoch, step=step)
        if self.labels is not None:
            new = self._read("bars").filter((F.col("epoch") == epoch) & (F.col("step") == step))
            self.labels.append(new, 2 * epoch + step)
        return prints.agg(F.max("_deadline")).first()[0] if final else None

    def close(self, epoch: int) -> None:
        """Emit every bar still open after micro-batch ``epoch``, as when the feed closes.

        The close mark lies past the last staged deadline, so closing again does
        nothing and a later restart with new prints never emits these bars again.
        """
        if epoch in self._epochs("closes"):
            return
        own = self._value("settled", epoch)
        last = self._emit(epoch, own, None, final=True)
        self._record("closes", epoch, max((v for v in (own, last) if v is not None), default=None))

    def bars(self) -> DataFrame | None:
        df = self._read("bars")
        return None if df is None else df.select(*BAR_COLUMNS)

    def signals(self) -> DataFrame | None:
        return None if self.labels is None else self.labels.read()

    def last_epoch(self) -> int:
        epochs = self._epochs("marks")
        return epochs[-1] if epochs else -1


def run_tick_stream(
    prints: DataFrame,
    path: str,
    checkpoint: str,
    lateness: dt.timedelta | None = dt.timedelta(hours=1),
    period: int | None = None,
    close_feed: bool = True,
    backlog: Backlog | None = None,
) -> TickBarSink:
    """Run the bar stream over ``prints`` until the available input is consumed.

    With a ``backlog``, bars and labels can be read after each micro-batch; without one, nothing is known
    about the order of the input, and they appear when all of it has been read.

    ``close_feed`` then emits the bars still open, as when the feed closes for
    the day; without it they wait for later prints. Restarting with the same
    ``checkpoint`` resumes after the last committed micro-batch.
    """
    spark = prints.sparkSession
    sink = TickBarSink(spark, path, lateness, period, backlog)
    query = (
        prints.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    sink.settle()
    if close_feed and sink.last_epoch() >= 0:
        sink.close(sink.last_epoch())
    return sink
