"""Tables that take batches as they are: versions meet when they are read or merged. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from crossmark.plans import incremental as INC
from crossmark.plans import market as M
from crossmark.sources.merged_table import MergedTable
from tests.compare import assert_same

DAYS = [dt.date(2026, 3, 2) + dt.timedelta(days=i) for i in range(4)] + [None]


def newest(pool):
    return pool.groupBy("id").agg(F.max_by(F.struct("day", "value", "age"), "age").alias("v")).select("id", "v.*")


def test_any_batches_give_the_newest_version_of_each_key(spark, tmp_path):
    rng = random.Random(1)
    table = MergedTable(spark, str(tmp_path), "day", ["id"], newest)
    assert table.read() is None and table.progress() is None
    known, waited = {}, 0
    for step in range(7):
        rows = [(rng.randrange(30), rng.choice(DAYS), rng.random(), rng.random()) for _ in range([20, 2, 30, 3, 3, 1, 40][step])]
        batch = spark.createDataFrame(rows, "id long, day date, value double, age double")
        table.append(batch, {"step": step})
        if step == 3:
            table.append(batch, {"step": step})  # repeated after a stop
        for row in rows:
            known[row[0]] = max(known.get(row[0], row), row, key=lambda r: r[3])
        waited += bool(table._state()["batches"])
        assert {tuple(r) for r in table.read().select("id", "day", "value", "age").collect()} == set(known.values())
        some = [r for r in known.values() if r[1] in DAYS[1:3]]
        assert {tuple(r) for r in table.read(DAYS[1:3]).select("id", "day", "value", "age").collect()} == set(some)
        assert table.progress() == {"step": step}
    assert 0 < waited < 7
    table.merge()
    assert len([n for n in os.listdir(tmp_path / "data") if n.startswith("write=")]) == 1


def test_lookback_reads_only_its_days(spark, sf0001, tmp_path):
    got = INC.stored_lookback_signals(spark, sf0001, str(tmp_path / "trades"))
    assert_same(got, M.lookback_signals(spark, sf0001).toPandas())
    plan = INC.trade_table(spark, str(tmp_path / "trades")).read(DAYS[:2])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [day" in plan and "Exchange" not in plan
