"""Readers for payloads and bar files saved as files rather than table rows.

Both build the same row shapes as the stored tables (one row per whole file),
so the same parsing applies: ``read_payload_files`` gives the payload table's
columns, ``read_bar_files`` gives the CSV file table's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _whole_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    return (
        spark.read.text(path, wholetext=True, pathGlobFilter=glob, recursiveFileLookup=True)
        .select(
            F.col("value").alias("content"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("uploaded_at"),
        )
    )


def read_payload_files(
    spark: SparkSession, path: str, run_id: int | None = None, glob: str = "*.json"
) -> DataFrame:
    """Saved vendor responses, one JSON file per ticker, as payload rows.

    The ticker is the file name without its extension; ``fetched_at`` is the
    file's modification time and ``http_status`` is 200 (a saved body).
    """
    files = _whole_files(spark, path, glob)
    name = F.regexp_extract("path", r"([^/]+?)(\.[^./]*)?$", 1)
    return files.select(
        F.xxhash64("path").alias("payload_id"),
        F.lit(run_id).cast("long").alias("run_id"),
        F.upper(name).alias("ticker"),
        F.col("uploaded_at").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("content").alias("body"),
        F.lit(None).cast("string").alias("error"),
    )


def read_bar_files(spark: SparkSession, path: str, ticker: str | None = None, glob: str = "*.csv") -> DataFrame:
    """CSV bar files on disk as file rows ``file_id, ticker, path, uploaded_at, content``.

    ``ticker`` is the argument, or else the file name up to its first ``_``
    (``ABCD3_20260302_20260306.csv`` gives ``ABCD3``).
    """
    files = _whole_files(spark, path, glob)
    from_name = F.upper(F.regexp_extract("path", r"([^/_]+)[^/]*$", 1))
    return files.select(
        F.xxhash64("path").alias("file_id"),
        (F.lit(ticker) if ticker else from_name).alias("ticker"),
        "path",
        "uploaded_at",
        "content",
    )
