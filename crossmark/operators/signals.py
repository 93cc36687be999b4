"""The crossover rule: simple moving average and BUY / SELL / HOLD / NEUTRO labels.

Per ticker, take the bars with a finite close in time order as ``c[1..N]``::

    mms[i]    = mean(c[max(1, i - period + 1) .. i])
    status[i] = BUY     if i > 1 and c[i] > mms[i] and c[i-1] <= mms[i-1]
                SELL    if i > 1 and c[i] < mms[i] and c[i-1] >= mms[i-1]
                NEUTRO  if neither holds and i = N
                HOLD    otherwise

The frame counts rows, not time. Comparisons are exact: the close is read as a
decimal, and the sign of ``close - mean`` is taken as the sign of
``close * n - sum`` on decimals, so a tie is a tie whatever a float mean gives.
``mms`` is reported as ``double(sum) / n``. Closes of up to 15 digits before and
12 after the point are read as they are. A series with any other close is counted in units of
its own last decimal, as whole numbers of up to 34 digits. Only frames that would need more are compared
with their mean in double precision.

The plan is one shuffle by ticker and one sort: the frame sum, the frame count,
``lag`` and ``lead`` all share one window specification. A ticker's bar count is
bounded by the number of buckets in the time span, not by its trading volume,
so window partitions stay small even for the hottest ticker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossmark.functions import is_finite
from crossmark.schemas import BUY, HOLD, NEUTRO, SELL

#: Internal exact frame columns kept by ``keep_exact=True``.
SUM_COL, COUNT_COL = "_frame_sum", "_frame_n"
#: The sign of ``close - mms``, kept by ``keep_side=True``.
SIDE_COL = "_side"


def _order(order: Sequence[str | Column]) -> list[Column]:
    cols = []
    for c in order:
        col = F.col(c) if isinstance(c, str) else c
        cols.append(col.asc_nulls_last())
    return cols


def finite_bars(bars: DataFrame) -> DataFrame:
    """The bars that take part in the rule: those with a finite close."""
    return bars.filter(is_finite("close"))


def _digits_and_power(close: Column) -> tuple[Column, Column]:
    """A double as all its decimal digits and the power of ten of the last one: ``12.5`` is ``125`` and ``-1``."""
    text = close.cast("string")
    body, power = F.substring_index(text, "E", 1), F.regexp_extract(text, "E(.*)", 1)
    decimals = F.length(F.substring_index(body, ".", -1))
    return F.replace(body, F.lit("."), F.lit("")), F.coalesce(power.try_cast("int"), F.lit(0)) - decimals


def _label_wide(
    bars: DataFrame,
    periods: Sequence[int],
    min_periods: int,
    keys: Sequence[str],
    order: Sequence[str | Column],
    last_label: str,
) -> DataFrame:
    """Label every bar for each period in ``periods`` with one shared window spec.

    Adds ``_frame_sum_<p>``, ``_frame_n_<p>``, ``_side_<p>``, ``mms_<p>`` and ``status_<p>``.
    """
    if not periods or min(periods) < 1 or min_periods < 1:
        raise ValueError("periods and min_periods must be at least 1")
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    p = F.col("close").try_cast("decimal(27,12)")
    inexact = ~F.coalesce(p.cast("double") == F.col("close"), F.lit(False))
    digits, power = _digits_and_power(F.col("close"))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    odd = F.max(inexact).over(whole)
    # in a series with other closes: the power of ten that all its closes are whole multiples of
    unit = F.when(odd, F.min(F.when(F.col("close") != 0, power)).over(whole))
    padded = F.rpad(digits, F.length(digits) + power - F.col("_unit"), "0")
    multiple = F.when(F.col("_unit").isNotNull(), F.when(F.col("close") == 0, 0).otherwise(padded.try_cast("decimal(34,0)")))
    bars = finite_bars(bars).withColumn("_unit", unit).withColumn("_multiple", multiple.cast("decimal(34,0)"))
    framed_cols = [F.lead(F.lit(1)).over(w).isNull().alias("_last")]
    for k in periods:
        frame = w.rowsBetween(-(k - 1), Window.currentRow)
        framed_cols.append(F.sum(p).over(frame).alias(f"{SUM_COL}_{k}"))
        framed_cols.append(F.count(F.lit(1)).over(frame).cast("int").alias(f"{COUNT_COL}_{k}"))
        framed_cols.append(F.max(inexact).over(frame).alias(f"_inexact_{k}"))
        framed_cols.append(F.avg("close").over(frame).alias(f"_mean_{k}"))
        framed_cols.append(F.sum("_multiple").over(frame).alias(f"_multiples_{k}"))
        framed_cols.append(F.count("_multiple").over(frame).alias(f"_whole_{k}"))
    framed = bars.select("*", *framed_cols)
    sided_cols = []
    for k in periods:
        s, n = F.col(f"{SUM_COL}_{k}"), F.col(f"{COUNT_COL}_{k}")
        full = n >= min_periods
        rough, mean = F.col(f"_inexact_{k}"), F.col(f"_mean_{k}")
        exact_side = F.signum(p * n.cast("decimal(5,0)") - s)
        m = F.col(f"_multiples_{k}")
        multiple_side = F.when(F.col(f"_whole_{k}") == n, F.signum(F.try_subtract(F.try_multiply(F.col("_multiple"), n.cast("decimal(4,0)")), m)))
        side = F.when(rough, F.coalesce(multiple_side, F.signum(F.col("close") - mean))).otherwise(exact_side)
        # frames of other closes keep their exact sum as far as it fits
        total = F.when(F.col(f"_whole_{k}") == n, F.concat(m.cast("string"), F.lit("E"), F.col("_unit").cast("string")))
        sided_cols.append(F.when(rough, total.try_cast("decimal(38,12)")).otherwise(s).alias(f"_total_{k}"))
        sided_cols.append(F.when(full, side).alias(f"_side_{k}"))
        sided_cols.append(F.when(full, F.when(rough, mean).otherwise(s.cast("double") / n)).alias(f"mms_{k}"))
    sided = framed.select("*", *sided_cols)
    status_cols = []
    for k in periods:
        side = F.col(f"_side_{k}")
        prev = F.lag(side).over(w)
        status_cols.append(
            F.when((side > 0) & (prev <= 0), F.lit(BUY))
            .when((side < 0) & (prev >= 0), F.lit(SELL))
            .when(F.col("_last"), F.lit(last_label))
            .otherwise(F.lit(HOLD))
            .alias(f"status_{k}")
        )
    spent = [f"{name}_{k}" for k in periods for name in ("_inexact", "_mean", "_multiples", "_whole", SUM_COL)]
    labelled = sided.select("*", *status_cols).drop("_last", "_unit", "_multiple", *spent)
    return labelled.withColumnsRenamed({f"_total_{k}": f"{SUM_COL}_{k}" for k in periods})


def label(
    bars: DataFrame,
    period: int = 20,
    min_periods: int = 1,
    keys: Sequence[str] = ("ticker",),
    order: Sequence[str | Column] = ("datetime",),
    last_label: str = NEUTRO,
    keep_exact: bool = False,
    keep_side: bool = False,
) -> DataFrame:
    """Add ``mms`` and ``status`` to ``bars`` by the crossover rule.

    Bars whose close is null, NaN or infinite are dropped first; they take no
    frame slot and are never the previous bar. ``keys`` are the series keys
    (``ticker``, or ``run_id, ticker`` for many runs at once); ``order`` sorts a
    series, nulls last, with extra columns as tie-breaks. With
    ``min_periods > 1`` the mean and the side are null until that many bars
    exist, and a cross needs both bars to have a mean. ``last_label`` is the
    label of a series' last bar when it is not a cross (``HOLD`` for outputs
    that are appended while the series grows).
    With ``keep_exact`` the exact frame sum and count stay as ``_frame_sum``
    and ``_frame_n`` (see :func:`exact_mean`). With ``keep_side`` the exact sign of
    ``close - mms`` stays as ``_side``.
    """
    wide = _label_wide(bars, [period], min_periods, keys, order, last_label)
    k = period
    out = wide.withColumnsRenamed(
        {
            f"mms_{k}": "mms", f"status_{k}": "status", f"{SIDE_COL}_{k}": SIDE_COL,
            f"{SUM_COL}_{k}": SUM_COL, f"{COUNT_COL}_{k}": COUNT_COL,
        }
    )
    if not keep_side:
        out = out.drop(SIDE_COL)
    if not keep_exact:
        out = out.drop(SUM_COL, COUNT_COL)
    return out


def exact_mean(decimals: int | None = None) -> Column:
    """The exact frame mean ``sum / n`` of a ``keep_exact`` result, optionally rounded.

    Rounding is half up, on the exact decimal and never on the float ``mms``.
    """
    mean = F.col(SUM_COL) / F.col(COUNT_COL)
    return mean if decimals is None else F.round(mean, decimals)


def sma(bars: DataFrame, period: int = 20, min_periods: int = 1) -> DataFrame:
    """The moving average alone: ``ticker, datetime, close, mms``."""
    return label(bars, period, min_periods).select("ticker", "datetime", "close", "mms")


def crossovers(signals: DataFrame) -> DataFrame:
    """The BUY and SELL rows of a labelled table (labels computed over all bars)."""
    return signals.filter(F.col("status").isin(BUY, SELL)).select(
        "ticker", "datetime", "close", "mms", "status"
    )


def multi_period(
    bars: DataFrame, periods: Sequence[int] = (10, 20, 50), min_periods: int = 1
) -> DataFrame:
    """The rule for several periods in one pass, one row per period and bar.

    All periods are framed over one window specification, so the plan keeps a
    single shuffle and sort; the wide result is then unpivoted by ``period``.
    """
    wide = _label_wide(bars, list(periods), min_periods, ("ticker",), ("datetime",), NEUTRO)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(int(k)).alias("period"),
                    F.col(f"mms_{k}").alias("mms"),
                    F.col(f"status_{k}").alias("status"),
                )
                for k in periods
            ]
        )
    ).alias("r")
    return wide.select("ticker", "datetime", "close", rows).select(
        "r.period", "ticker", "datetime", "close", "r.mms", "r.status"
    )
