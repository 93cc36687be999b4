"""What the crossover rule would have earned, against holding all along."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossmark.schemas import BUY, SELL


#: The columns that name a series of bars.
SERIES = ("ticker", "period")


def with_trades(signals: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """The bars of each series that open a trade, and each series' first bar.

    A BUY opens a trade if the last signal before it was not a BUY; the next SELL
    ends it, else the series' last bar. ``opens`` tells the two kinds of rows apart.
    All frames grow row by row, so a long series costs linear time.
    """
    series = Window.partitionBy(*keys)
    earlier = series.orderBy("datetime").rowsBetween(Window.unboundedPreceding, -1)
    later = series.orderBy(F.desc("datetime")).rowsBetween(Window.unboundedPreceding, -1)
    status, bar = F.col("status"), F.struct("datetime", "close")
    held = F.last(F.when(status.isin(BUY, SELL), status), ignorenulls=True).over(earlier)
    sale = F.last(F.when(status == SELL, bar), ignorenulls=True).over(later)
    final = F.first(bar).over(series.orderBy(F.desc("datetime")).rowsBetween(Window.unboundedPreceding, 0))
    return (
        signals.select(*keys, "datetime", "close", "status", sale.alias("sale"), final.alias("final"))
        .withColumn("opens", (status == BUY) & (F.coalesce(held, F.lit(SELL)) == SELL))
        .withColumn("first", F.count("*").over(earlier) == 0)
        .filter("opens OR first")
        .withColumn("end", F.coalesce("sale", "final"))
        .select(
            *keys, "opens", "first", F.col("datetime").alias("start_time"), F.col("close").alias("start_close"),
            F.col("end.datetime").alias("end_time"), F.col("end.close").alias("end_close"), F.col("final.close").alias("final_close"),
        )
    )


def summary(trades: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Per series: trades, wins, their growth, and that of holding throughout."""
    won = F.col("opens") & (F.col("end_close") > F.col("start_close"))
    growth = F.product(F.when(F.col("opens"), F.col("end_close") / F.col("start_close")).otherwise(1.0))
    return trades.groupBy(*keys).agg(
        F.count_if("opens").alias("trades"),
        F.count_if(won).alias("wins"),
        growth.alias("growth"),
        F.max(F.when(F.col("first"), F.col("final_close") / F.col("start_close"))).alias("hold_growth"),
    )


def walk_forward(signals: DataFrame, usual: int = 20) -> DataFrame:
    """What each ticker earned per week with the average length that did best in its week before.

    ``signals`` holds the labels for several periods. Every week is traded alone: nothing
    is held at its first bar, and what is held at its last is sold there. Growths that
    differ by less than a billionth tie; a tie goes to ``usual``, else to the shortest period.
    """
    weekly = ("ticker", "week", "period")
    week = F.trunc(F.to_date("datetime"), "week")
    earned = summary(with_trades(signals.withColumn("week", week), weekly), weekly)
    # one short list per week: as many entries as there are periods
    result = F.struct((F.col("period") != usual).alias("unusual"), "period", "growth")
    weeks = earned.groupBy("ticker", "week").agg(
        F.sort_array(F.collect_list(result)).alias("results"), F.max("growth").alias("best"), F.first("hold_growth").alias("hold_growth")
    )
    good = F.filter("results", lambda r: (F.col("best") - r["growth"] < F.col("best") * 1e-9) | (r["growth"] == F.col("best")))
    before = Window.partitionBy("ticker").orderBy("week")
    chosen = weeks.withColumn("choice", F.lag(F.get(good, F.lit(0))).over(before)).filter("choice IS NOT NULL")
    now = F.get(F.filter("results", lambda r: r["period"] == F.col("choice.period")), F.lit(0))
    return chosen.select(
        "ticker", "week", "choice.period", F.col("choice.growth").alias("past_growth"), now["growth"].alias("growth"), "hold_growth"
    )


def portfolio(signals: DataFrame) -> DataFrame:
    """What equal shares of money in all tickers were worth after each day, traded by their signals.

    A ticker matters only on days with bars of its own: it then adds the change of its
    worth to the day, and the days' changes are added up. So no row is made for a ticker
    without bars, and the windows without a key hold one row per day.
    """
    series = Window.partitionBy("ticker").orderBy("datetime")
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    signal = F.when(F.col("status").isin(BUY, SELL), F.col("status"))
    bars = (
        signals.select("ticker", "datetime", "close", signal.alias("signal"))
        .withColumn("held", F.coalesce(F.last("signal", ignorenulls=True).over(so_far) == BUY, F.lit(False)))
        .withColumn("held_before", F.coalesce(F.lag("held").over(series), F.lit(False)))
        .withColumn("start", F.last(F.when(F.col("held") & ~F.col("held_before"), F.col("close")), ignorenulls=True).over(so_far))
        .withColumn("ended", F.product(F.when(F.col("held_before") & ~F.col("held"), F.col("close") / F.col("start")).otherwise(1.0)).over(so_far))
    )
    day = F.to_date("datetime")
    worth = F.col("ended") * F.when(F.col("held"), F.col("close") / F.col("start")).otherwise(1.0)
    ends = (
        bars.select(
            "ticker", "datetime", day.alias("day"), worth.alias("worth"), F.col("held").cast("long").alias("held"),
            (F.col("close") / F.first("close").over(so_far)).alias("hold"), F.lead(day).over(series).alias("next_day"),
        )
        .filter("next_day IS NULL OR next_day > day")
        .select(
            "day",
            (F.col("worth") - F.lag("worth", 1, 1.0).over(series)).alias("worth"),
            (F.col("hold") - F.lag("hold", 1, 1.0).over(series)).alias("hold"),
            (F.col("held") - F.lag("held", 1, 0).over(series)).alias("held"),
            F.lag("day").over(series).isNull().alias("new"),
        )
    )
    changes = ends.groupBy("day").agg(F.sum("worth").alias("worth"), F.sum("hold").alias("hold"), F.sum("held").alias("held"), F.count_if("new").alias("new"))
    days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tickers = F.sum("new").over(Window.partitionBy())
    return (
        changes.select(
            "day",
            (F.sum("worth").over(days) / tickers + 1).alias("value"),
            (F.sum("hold").over(days) / tickers + 1).alias("hold_value"),
            F.sum("held").over(days).alias("held"),
        )
        .withColumn("of_peak", F.col("value") / F.greatest(F.lit(1.0), F.max("value").over(days)))
        .select("day", "value", "hold_value", "of_peak", "held")
    )
