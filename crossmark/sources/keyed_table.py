"""A Parquet table kept current by keyed upserts that rewrite only touched partitions.

An upsert reads the touched partitions, resolves each key to one row with a
caller-supplied rule, and writes the result to a new folder
``<path>/data/write=<id>``. Then a small numbered file under ``<path>/states``
switches to it: it names the folder that holds each partition, and how far the
caller has come. Readers follow the newest such file alone. A job that stops at
any point thus leaves the table as it was before the batch or as it is after it,
with the progress that belongs to it, and what an unfinished write left behind
is never read.

One job at a time may write to a table. Replaced partitions are removed if the
same run wrote them; older ones stay until the table's owner cleans up.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crossmark.session import delete_own, list_dirs, list_names, move_into_place, read_text, unique_name, write_text

#: The partition folder name that Spark gives to null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class KeyedTable:
    """A Parquet table at ``path``, partitioned by a date column, with upserts and a progress record."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_col = partition_col
        self._written: set[str] = set()

    def _state(self) -> dict[str, Any]:
        numbers = [int(n) for n in list_names(self.spark, f"{self.path}/states") if n.isdigit()]
        if not numbers:
            return {"number": 0, "schema": None, "partitions": {}, "progress": None}
        return json.loads(read_text(self.spark, f"{self.path}/states/{max(numbers)}"))

    def _switch(self, state: dict[str, Any]) -> None:
        """Make ``state`` the newest one; the file appears under its name only when it is complete."""
        draft = f"{self.path}/states/draft-{unique_name()}"
        write_text(self.spark, draft, json.dumps(state))
        move_into_place(self.spark, draft, f"{self.path}/states/{state['number']}")

    def read(self) -> DataFrame | None:
        """The stored rows, or None while there are none."""
        state = self._state()
        if not state["partitions"]:
            return None
        folders = [f"{self.path}/data/{write}/{name}" for name, write in state["partitions"].items()]
        rows = self.spark.read.schema(StructType.fromJson(state["schema"])).option("basePath", f"{self.path}/data")
        return rows.parquet(*folders).drop("write")

    def progress(self) -> Any:
        """What the last finished upsert recorded, or None."""
        return self._state()["progress"]

    def upsert(
        self,
        updates: DataFrame,
        touched: list,
        resolve: Callable[[DataFrame], DataFrame],
        progress: Any = None,
    ) -> None:
        """Replace partitions ``touched`` with ``resolve(stored rows there + updates)``.

        ``updates`` must carry the partition column, and ``resolve`` must return
        it. ``touched`` lists the partition values to rewrite; it must cover the
        partitions of every update and of every stored row that an update
        replaces. ``progress`` (anything JSON can hold) takes effect together
        with the rows.
        """
        part = self.partition_col
        state, current, pool = self._state(), self.read(), updates
        if current is not None:
            current = current.filter(F.col(part).isin(touched) | (F.col(part).isNull() & F.lit(None in touched)))
            pool = current.select(*updates.columns).unionByName(updates)
        kept = resolve(pool)
        write = f"write={unique_name()}"
        # No shuffle by partition value: a hot partition is written by many
        # tasks in parallel, each task writing its partitions one at a time.
        kept.write.partitionBy(part).parquet(f"{self.path}/data/{write}")
        self._written.add(write)

        replaced = {f"{part}={_NULL_PARTITION if v is None else v}" for v in touched}
        old = state["partitions"]
        filled = [n for n in list_dirs(self.spark, f"{self.path}/data/{write}") if n.startswith(f"{part}=")]
        self._switch(
            {
                "number": state["number"] + 1,
                "schema": kept.schema.jsonValue(),
                "partitions": {n: w for n, w in old.items() if n not in replaced} | dict.fromkeys(filled, write),
                "progress": progress,
            }
        )
        for name in replaced & old.keys():
            if old[name] in self._written:
                delete_own(self.spark, f"{self.path}/data/{old[name]}/{name}")
