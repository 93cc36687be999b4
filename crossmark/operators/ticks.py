"""Trade-feed cleaning: resends, corrections and invalid prints.

The feed repeats some prints exactly (resends) and later re-sends others with a
new price or size (corrections). The valid version of a trade is its row with
the latest ``received_at``; ties are broken by the greatest
``(ticker, ts, price, size)`` in Spark's ordering, where nulls are lowest and
NaN is above every number.

All grouping is by ``trade_id``, which holds only a few rows per key, so the
shuffle is even however skewed the tickers are. The valid version is picked
with a window over ``trade_id`` (``row_number`` in version order, plus the
partition's row count): one shuffle and one sort. A grouped aggregate would
add a map-side sort of the whole feed for a partial aggregation that saves
nothing, since almost every key is unique.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossmark.functions import is_finite
from crossmark.operators.bars import select_tickers

TICK_COLUMNS = ["trade_id", "ticker", "ts", "price", "size", "received_at"]


def version_order() -> list:
    """Version order, newest first: greatest ``(received_at, ticker, ts, price, size)``, nulls lowest."""
    return [F.col(c).desc_nulls_last() for c in ("received_at", "ticker", "ts", "price", "size")]


def latest_versions(ticks: DataFrame) -> DataFrame:
    """One row per ``trade_id``: its valid version, plus ``versions``, its row count.

    Invalid prices and sizes are kept; see :func:`valid_trades`.
    """
    by_trade = Window.partitionBy("trade_id")
    newest_first = by_trade.orderBy(*version_order())
    return (
        ticks.select(
            *TICK_COLUMNS,
            # a rank would make Spark sort the whole feed before the shuffle, too
            F.lag(F.lit(1)).over(newest_first).isNull().alias("_newest"),
            F.count(F.lit(1)).over(by_trade).cast("int").alias("versions"),
        )
        .filter("_newest")
        .select(*TICK_COLUMNS, "versions")
    )


def versions_of_tickers(ticks: DataFrame, tickers: Iterable[str] | DataFrame, most_ids: int = 1_000_000) -> DataFrame:
    """All rows of the trades that have at least one version with one of ``tickers``.

    It drops most other prints before the feed is shuffled by trade. Versions with another
    ticker stay, since a correction can move a trade from one ticker to another. The trade ids are sent to
    all tasks if there are at most ``most_ids`` (16 MB), and joined otherwise.
    """
    ids = select_tickers(ticks, tickers).select("trade_id").distinct()
    few = ids.limit(most_ids + 1).count() <= most_ids
    return ticks.join(F.broadcast(ids) if few else ids, "trade_id", "left_semi")


def _price_ok() -> F.Column:
    return is_finite("price") & (F.col("price") > 0)


def _size_ok() -> F.Column:
    return F.col("size").isNotNull() & (F.col("size") > 0)


def valid_trades(trades: DataFrame) -> DataFrame:
    """Trades whose price is finite and positive and whose size is positive."""
    return trades.filter(_price_ok() & _size_ok())


def quarantine(trades: DataFrame) -> DataFrame:
    """Trades that cannot enter a bar, with ``reason`` ``bad_price`` or ``bad_size``.

    Together with :func:`valid_trades` this covers every trade exactly once.
    """
    reason = F.when(~_price_ok(), F.lit("bad_price")).otherwise(F.lit("bad_size"))
    return trades.filter(~(_price_ok() & _size_ok())).select(
        "trade_id", "ticker", "ts", "price", "size", reason.alias("reason")
    )


def clean_trades(ticks: DataFrame) -> DataFrame:
    """The valid version of every trade, ready for bar building."""
    return valid_trades(latest_versions(ticks))
