"""CSV snapshots: the run-stamped tables a job writes, and the history read back.

A snapshot is a folder ``<base_path>/<prefix><stamp>/`` of CSV part files with a
header, commas, no index column, empty fields for nulls and NaN, and bar times
as ``yyyy-MM-dd HH:mm:ss``. Writing replaces only that folder, and a finished one
holds ``_SUCCESS``. Many runs are written by one job into a hidden folder and then
moved to their places. The reader also accepts single files named
``<prefix><stamp>.csv``; each run's time comes from its stamp, read as local time
in the stamp's zone. Runs that start in the same second share a stamp: all but the first
add their id to the name, as ``<prefix><stamp>_run<id>``. Other files under ``base_path`` are left alone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossmark.functions import stamp_to_utc_wall
from crossmark.schemas import SIGNAL_COLUMNS, SNAPSHOT_SCHEMA
from crossmark.session import delete_own, list_dirs, list_names, move_into_place, path_exists, unique_name, write_text

DEFAULT_PREFIX = "analise_b3_"
DEFAULT_ZONE = "America/Sao_Paulo"
NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss"
_STAMP = r"(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})"
_RUN = r"((?:_run-?\d+)?)"


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN in any column as null, as a snapshot stores it."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def snapshot_rows(signals: DataFrame) -> DataFrame:
    """The snapshot columns of a labelled table, NaN turned into null."""
    return nan_to_null(signals.select(*SIGNAL_COLUMNS))


def write_snapshot(signals: DataFrame, path: str, sort: bool = True) -> None:
    """Write one snapshot folder, replacing only ``path``; a failed write raises."""
    rows = snapshot_rows(signals)
    if sort:
        rows = rows.orderBy(F.col("ticker").asc_nulls_last(), F.col("datetime").asc_nulls_last())
    (
        rows.write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", NTZ_FORMAT)
        .csv(path)
    )


def written_snapshots(spark: SparkSession, base_path: str, prefix: str = DEFAULT_PREFIX) -> list[str]:
    """Names of the finished snapshots under ``base_path`` (a metadata listing)."""
    names = [n for n in list_names(spark, base_path) if re.fullmatch(re.escape(prefix) + _STAMP + _RUN, n)]
    return [n for n in names if path_exists(spark, f"{base_path}/{n}/_SUCCESS")]


def write_run_snapshots(signals: DataFrame, names: list[str], base_path: str) -> None:
    """Write the snapshots ``names`` in one job; those without rows get a header only.

    ``signals`` carries ``snapshot`` (``<prefix><stamp>``), one of ``names``. A
    stop leaves each snapshot as it was or complete.
    """
    if not names:
        return
    if len(set(names)) < len(names):
        raise ValueError("two runs would write the same snapshot")
    spark = signals.sparkSession
    rows = nan_to_null(signals.select("snapshot", *SIGNAL_COLUMNS))
    # An explicit count keeps adaptive execution from coalescing a small result into one
    # task that would then write every run's folder in turn. Ranges of tickers let several
    # tasks write one run's folder, each its own part of the order.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ticker = F.col("ticker").asc_nulls_last()
    rows = rows.repartitionByRange(n, F.col("snapshot"), ticker).sortWithinPartitions(
        "snapshot", ticker, F.col("datetime").asc_nulls_last()
    )
    made = f"{base_path}/_new-{unique_name()}"
    (
        rows.write.option("header", True)
        .option("timestampNTZFormat", NTZ_FORMAT)
        .partitionBy("snapshot")
        .csv(made)
    )
    filled = set(list_dirs(spark, made))
    for name in names:
        folder = f"{made}/snapshot={name}"
        if f"snapshot={name}" not in filled:
            write_text(spark, f"{folder}/part-00000.csv", ",".join(SIGNAL_COLUMNS) + "\n")
        write_text(spark, f"{folder}/_SUCCESS", "")
        move_into_place(spark, folder, f"{base_path}/{name}")
    delete_own(spark, made)


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot files under the declared schema; volumes may be written like ``100.0``."""
    text_volume = T.StructType([T.StructField(f.name, T.StringType() if f.name == "volume" else f.dataType) for f in SNAPSHOT_SCHEMA])
    return (
        spark.read.schema(text_volume)
        .option("header", True)
        .option("timestampNTZFormat", NTZ_FORMAT)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )


def _snapshot_columns() -> list[Column]:
    whole = F.coalesce(F.col("volume").try_cast("long"), F.col("volume").try_cast("double").try_cast("long"))
    return [whole.alias(c) if c == "volume" else F.col(c) for c in SIGNAL_COLUMNS]


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read one snapshot folder or file."""
    return _read_csv(spark, path).select(*_snapshot_columns())


def read_history(
    spark: SparkSession,
    base_path: str,
    prefix: str = DEFAULT_PREFIX,
    zone: str = DEFAULT_ZONE,
    latest_only: bool = False,
) -> DataFrame:
    """Every snapshot row under ``base_path`` with ``snapshot`` (its name) and ``run_ts``.

    ``run_ts`` is the stamp read as ``zone`` local time, as a zone-less UTC wall
    time. Rows are not deduplicated: overlapping runs disagree by design. With
    ``latest_only`` each ``(ticker, datetime)`` keeps one row, from the newest
    ``run_ts``; repeated rows of one bar inside a run are told apart
    by their values, greatest first, so the choice is deterministic. That is a
    grouped aggregate by bar key, combined map-side before the shuffle.
    """
    if not any(re.match(re.escape(prefix) + _STAMP, n) for n in list_names(spark, base_path)):
        named = [T.StructField("run_ts", T.TimestampNTZType()), T.StructField("snapshot", T.StringType())]
        return spark.createDataFrame([], T.StructType(named + SNAPSHOT_SCHEMA.fields))
    stamp, run = (F.regexp_extract("_metadata.file_path", re.escape(prefix) + _STAMP + _RUN, i) for i in (1, 2))
    out = _read_csv(spark, f"{base_path}/{prefix}*").select(
        stamp_to_utc_wall(stamp, zone).alias("run_ts"),
        F.concat(F.lit(prefix), stamp, run).alias("snapshot"),
        *_snapshot_columns(),
    )
    if latest_only:
        from crossmark.operators.history import latest_per_key

        columns = ["run_ts", "snapshot", *SIGNAL_COLUMNS]
        order = ["run_ts"] + [c for c in SIGNAL_COLUMNS if c not in ("ticker", "datetime")]
        out = latest_per_key(out.filter(F.col("datetime").isNotNull()), order, columns)
    return out
