"""A keyed Parquet table that takes batches as they are and finds each key's row when it is read.

A batch is appended to a folder of its own, without a look at the stored rows. Reading resolves
the versions of each key. So that this stays cheap, all rows are merged into one base
once several batches since then hold half as many rows as it: each row is rewritten a number of times
that grows with the logarithm of the table. The base holds one row per key, so while no batch is
waiting, a few partitions can be read without the others.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crossmark.session import delete_own, unique_name
from crossmark.sources.keyed_table import KeyedTable

#: Batches that may wait however small they are.
_MOST_BATCHES = 64


class MergedTable(KeyedTable):
    """A table at ``path`` with one row for each ``key``, the one ``resolve`` chooses from all its versions.

    ``resolve`` must give the same row for versions in any order, and for
    chosen rows together with more versions.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_col: str, key: list[str], resolve: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(spark, path, partition_col)
        self.key, self.resolve = key, resolve

    def _rows(self, state: dict[str, Any], writes: list[str]) -> DataFrame:
        rows = self.spark.read.schema(StructType.fromJson(state["schema"])).option("basePath", f"{self.path}/data")
        return rows.parquet(*(f"{self.path}/data/{w}" for w in writes)).drop("write")

    def _write(self, rows: DataFrame) -> tuple[str, int]:
        write = f"write={unique_name()}"
        rows.write.partitionBy(self.partition_col).parquet(f"{self.path}/data/{write}")
        self._written.add(write)
        return write, self.spark.read.schema(rows.schema).parquet(f"{self.path}/data/{write}").count()  # from the file footers

    def append(self, updates: DataFrame, progress: Any = None) -> None:
        """Add a batch; ``progress`` takes effect together with its rows. A repeated batch changes nothing."""
        write, rows = self._write(updates)
        old = self._state()
        state = {"base": None, "batches": {}} | old | {"number": old["number"] + 1, "schema": updates.schema.jsonValue()}
        state |= {"batches": state["batches"] | {write: rows}, "progress": progress}
        self._switch(state)
        waiting = state["batches"]
        if len(waiting) >= _MOST_BATCHES or (len(waiting) >= 4 and 2 * sum(waiting.values()) >= state.get("base_rows", 0)):
            self.merge()

    def merge(self) -> None:
        """Make one base of all rows; the old folders go if this run wrote them."""
        state = self._state()
        if not state.get("batches"):
            return
        spent = [*state["batches"], *([state["base"]] if state["base"] else [])]
        base, rows = self._write(self.resolve(self._rows(state, spent)))
        self._switch(state | {"number": state["number"] + 1, "base": base, "base_rows": rows, "batches": {}})
        for write in self._written.intersection(spent):
            delete_own(self.spark, f"{self.path}/data/{write}")

    def read(self, parts: list | None = None) -> DataFrame | None:
        """One row per key, or None while there are none; with ``parts`` only those of these partitions.

        With waiting batches, the keys in them are also looked up in the other partitions, as a new
        version can lie in another partition than the one it replaces.
        """
        state = self._state()
        waiting = list(state.get("batches", {}))
        base = self._rows(state, [state["base"]]) if state.get("base") else None
        inside = F.lit(True) if parts is None else F.col(self.partition_col).isin(parts)
        if not waiting:
            return None if base is None else base.filter(inside)
        pool = self._rows(state, waiting)
        if base is not None:
            if parts is not None:
                moved = base.filter(~F.coalesce(inside, F.lit(False))).join(pool.select(*self.key).distinct(), self.key, "left_semi")
                base = base.filter(inside).unionByName(moved)
            pool = pool.unionByName(base)
        return self.resolve(pool).filter(inside)
