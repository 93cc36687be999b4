"""Labels of bars that are appended to their tickers' series run by run.

Each append needs only the last ``period`` bars of every ticker. They are kept
in a small table of their own, written anew per append, so the cost of an append
doesn't grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossmark.operators import signals as S
from crossmark.schemas import BAR_COLUMNS, BAR_SCHEMA, HOLD, SIGNAL_COLUMNS, SNAPSHOT_SCHEMA
from crossmark.session import list_names, path_exists


class AppendedSignals:
    """The append-only table ``<path>/signals`` and the bars ``<path>/tails`` that the next labels need.

    An append has a number. Repeating the last one, as after a stop, writes the
    same rows to the same place.
    """

    def __init__(self, spark: SparkSession, path: str, period: int):
        self.spark, self.path, self.period = spark, path.rstrip("/"), period

    def tail(self, before: int) -> DataFrame:
        """The last bars of every ticker as of the appends numbered below ``before``."""
        done = [int(n) for n in list_names(self.spark, f"{self.path}/tails") if n.isdigit() and int(n) < before]
        for n in sorted(done, reverse=True):
            if path_exists(self.spark, f"{self.path}/tails/{n:012d}/_SUCCESS"):
                return self.spark.read.schema(BAR_SCHEMA).parquet(f"{self.path}/tails/{n:012d}")
        return self.spark.createDataFrame([], BAR_SCHEMA)

    def append(self, bars: DataFrame, number: int) -> None:
        """Label ``bars``, which are later than all earlier ones of their tickers."""
        pool = self.tail(number).withColumn("_new", F.lit(False)).unionByName(
            bars.select(*BAR_COLUMNS, F.lit(True).alias("_new"))
        )
        labelled = S.label(pool, self.period, last_label=HOLD).filter("_new").select(*SIGNAL_COLUMNS)
        labelled.write.mode("overwrite").parquet(f"{self.path}/signals/part={number}")
        newest = Window.partitionBy("ticker").orderBy(F.desc("datetime"))
        kept = S.finite_bars(pool).withColumn("_rank", F.row_number().over(newest)).filter(F.col("_rank") <= self.period)
        kept.select(*BAR_COLUMNS).write.mode("overwrite").parquet(f"{self.path}/tails/{number:012d}")

    def read(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.path}/signals"):
            return self.spark.createDataFrame([], SNAPSHOT_SCHEMA)
        return self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{self.path}/signals").select(*SIGNAL_COLUMNS)
