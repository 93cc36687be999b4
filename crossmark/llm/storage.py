"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossmark.session import delete_own, fresh_dir

#: Lets Spark remove the shuffle files of a query once it has finished.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` for the tables of one operator run.

    A stored table cuts the lineage: a lost executor costs only the tasks of the
    running step, and a table that several steps read is computed once. The shuffle files of a
    step are removed when its table is written, since nothing can need them again.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = fresh_dir(spark, name)
        self._made = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the written table."""
        self._made += 1
        path = f"{self.path}/{self._made:03d}"
        before = self.spark.conf.get(_FREE_SHUFFLES, "false")
        self.spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_FREE_SHUFFLES, before)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored.stored_at = path
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that :meth:`store` wrote and that nothing reads any more."""
        for table in tables:
            delete_own(self.spark, table.stored_at)

