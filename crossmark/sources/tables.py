"""Scans of the stored market tables.

Each table lives in ``<base>/<name>.parquet``. Scans are lazy, so later
projections and filters reach the Parquet reader as pruned columns and pushed
filters.
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan table ``name`` stored under folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def ticks(spark: SparkSession, base: str) -> DataFrame:
    """Trade prints: ``trade_id, ticker, ts, price, size, received_at``."""
    return read_table(spark, base, "ticks")


def quote_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Raw vendor responses, one per fetch of one ticker in one run."""
    return read_table(spark, base, "quote_payloads")


def runs(spark: SparkSession, base: str) -> DataFrame:
    """The job schedule: one row per job start."""
    return read_table(spark, base, "runs")


def bar_csv_files(spark: SparkSession, base: str) -> DataFrame:
    """Bar files exported by a second vendor, one row per file with its text."""
    return read_table(spark, base, "bar_csv_files")


def watchlist_entries(spark: SparkSession, base: str) -> DataFrame:
    """Additions of tickers to watchlists, with their removal times."""
    return read_table(spark, base, "watchlist_entries")
