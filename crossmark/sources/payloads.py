"""Quote payloads: classification, flattening and quality figures.

A payload is one vendor response for one ticker in one run. It yields bars
when the request succeeded, the body is one JSON object, and its bar array
(``historicalData`` by default) has at least one element. Everything here is a
per-row expression over the payload table: the JSON is parsed once per row
under a declared schema, and no step shuffles except the final groupings of
the reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossmark.functions import epoch_seconds_to_wall, is_finite, mask_tokens, utc_wall
from crossmark.schemas import PAYLOAD_BAR_FIELDS, PAYLOAD_BAR_SCHEMA

REQUEST_FAILED, NOT_JSON, NO_HISTORY = "request_failed", "not_json", "no_history"

PAYLOAD_KEYS = ["payload_id", "run_id", "ticker", "fetched_at"]


#: A quoted special number such as ``"close": "NaN"``, which the JSON reader would take for a number.
_QUOTED_SPECIAL = r':\s*"[+-]?(?:NaN|INF|Infinity)"'


def _array_schema(array_key: str, element: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(array_key, T.ArrayType(element))])


def _envelope(array_key: str) -> Column:
    """The body parsed inside a larger document: ``body`` (an array of one) and ``end``.

    ``end`` is reached only if the body is complete and nothing follows it.
    Elements of the bar array stay JSON text, so each counts whatever its type.
    """
    schema = T.StructType(
        [
            T.StructField("body", T.ArrayType(_array_schema(array_key, T.StringType()))),
            T.StructField("end", T.IntegerType()),
        ]
    )
    text = F.regexp_replace("body", _QUOTED_SPECIAL, ":null")
    return F.from_json(F.concat(F.lit('{"body":['), text, F.lit('],"end":1}')), schema)


def classify(payloads: DataFrame, array_key: str = "historicalData") -> DataFrame:
    """Add ``_bars`` (the parsed bar array), ``reason`` and a masked ``error``.

    ``reason`` is null for a payload that yields bars, else the first of
    ``request_failed`` (an error, no status or a status outside 200-299),
    ``not_json`` (no body, or not one JSON object) and ``no_history`` (the
    array is missing, null, not an array, or empty).
    """
    status = F.col("http_status")
    failed = F.col("error").isNotNull() | status.isNull() | (status < 200) | (status > 299)
    parsed = payloads.select("*", _envelope(array_key).alias("_parsed"))
    one = F.get(F.col("_parsed.body"), F.lit(0))
    is_object = (F.col("_parsed.end") == 1) & (F.size("_parsed.body") == 1) & one.isNotNull()
    elements = one[array_key]
    has_bars = F.coalesce(is_object & (F.size(elements) > 0), F.lit(False))
    reason = (
        F.when(failed, F.lit(REQUEST_FAILED))
        .when(has_bars, F.lit(None).cast("string"))
        .when(~F.coalesce(is_object, F.lit(False)), F.lit(NOT_JSON))
        .otherwise(F.lit(NO_HISTORY))
    )
    bars = F.transform(elements, lambda e: F.from_json(e, PAYLOAD_BAR_SCHEMA))
    return (
        parsed.withColumn("reason", reason)
        .withColumn("_bars", F.when(F.col("reason").isNull(), bars))
        .drop("_parsed")
        .withColumn("error", mask_tokens("error"))
    )


def skipped(classified: DataFrame) -> DataFrame:
    """Payloads that yield no bar: ``payload_id, run_id, ticker, reason, error``."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "payload_id", "run_id", "ticker", "reason", "error"
    )


def flatten(classified: DataFrame) -> DataFrame:
    """One row per element of a good payload's bar array, ``pos`` its 0-based position.

    ``datetime`` is the UTC wall time of ``date`` (epoch seconds); numbers that
    are missing, null or quoted give null; ``volume`` becomes an integer.
    """
    # posexplode_outer keeps Spark from inferring a size filter on the array
    # and pushing it (and the JSON parse inside it) below the projection.
    exploded = classified.select(*PAYLOAD_KEYS, F.posexplode_outer("_bars").alias("pos", "b")).filter(
        F.col("pos").isNotNull()
    )
    return exploded.select(
        *PAYLOAD_KEYS,
        F.col("pos").cast("int").alias("pos"),
        epoch_seconds_to_wall(F.col("b.date").try_cast("long")).alias("datetime"),
        F.col("b.open").alias("open"),
        F.col("b.high").alias("high"),
        F.col("b.low").alias("low"),
        F.col("b.close").alias("close"),
        F.col("b.volume").try_cast("long").alias("volume"),
    )


def clean(bars: DataFrame) -> DataFrame:
    """Keep the bars whose close is a finite number; everything else stays."""
    return bars.filter(is_finite("close"))


def partial(bars: DataFrame, minutes: int = 30) -> DataFrame:
    """Bars that had not ended when fetched: ``datetime + minutes > fetched_at``."""
    end = F.timestamp_add("MINUTE", F.lit(minutes), F.col("datetime"))
    return bars.filter(F.col("datetime").isNotNull() & (end > utc_wall("fetched_at"))).select(
        "payload_id", "pos", "ticker", "datetime", "fetched_at", "close", "volume"
    )


def _value_key(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("\u0000null"))


def duplicates(bars: DataFrame) -> DataFrame:
    """Bar times that repeat inside one payload, with ``copies`` and ``identical``.

    ``identical`` compares open, high, low, close and volume with nulls equal to
    nulls and NaN equal to NaN, through per-field minimum and maximum keys.
    """
    fields = ["open", "high", "low", "close", "volume"]
    aggs = [F.count(F.lit(1)).cast("int").alias("copies"), F.first("ticker").alias("ticker")]
    for f in fields:
        aggs += [F.min(_value_key(f)).alias(f"_min_{f}"), F.max(_value_key(f)).alias(f"_max_{f}")]
    grouped = bars.filter(F.col("datetime").isNotNull()).groupBy("payload_id", "datetime").agg(*aggs)
    identical = F.lit(True)
    for f in fields:
        identical = identical & (F.col(f"_min_{f}") == F.col(f"_max_{f}"))
    return grouped.filter(F.col("copies") > 1).select(
        "payload_id", "ticker", "datetime", "copies", identical.alias("identical")
    )


def raw_record(classified: DataFrame) -> DataFrame:
    """The stored form of each payload: parse outcome, masked error and the body."""
    return classified.select(
        "payload_id",
        "run_id",
        "ticker",
        "fetched_at",
        "http_status",
        F.col("reason").isNull().alias("ok"),
        F.coalesce(F.size("_bars"), F.lit(0)).cast("int").alias("n_bars"),
        "reason",
        "error",
        "body",
    )


def quality_by_run(classified: DataFrame) -> DataFrame:
    """Per run: payloads, skip reasons, bars, unusable closes and repeated bar times.

    Bar figures are computed per payload with array functions, so the only
    shuffle is the final grouping by run.
    """
    arr = F.coalesce(F.col("_bars"), F.array())
    n = F.size(arr)
    bad_close = F.size(F.filter(arr, lambda b: ~is_finite(b["close"])))
    repeated = n - F.size(F.array_distinct(F.transform(arr, lambda b: b["date"])))
    per_payload = classified.select(
        "run_id",
        "reason",
        n.alias("_n"),
        bad_close.alias("_bad"),
        repeated.alias("_rep"),
    )

    def count_reason(r: str) -> Column:
        return F.count(F.when(F.col("reason") == r, F.lit(1))).alias(r)

    return per_payload.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("payloads"),
        count_reason(REQUEST_FAILED),
        count_reason(NOT_JSON),
        count_reason(NO_HISTORY),
        F.sum("_n").cast("long").alias("bars"),
        F.sum("_bad").cast("long").alias("bad_close"),
        F.sum("_rep").cast("long").alias("repeated"),
    )


def schema_drift(classified: DataFrame, array_key: str = "historicalData") -> DataFrame:
    """Per run and bar field: elements that have the key, have it as JSON null, or lack it.

    Fields are the declared bar fields plus every other key seen in the run.
    Elements are parsed as string maps, so key names stay case-sensitive and
    JSON null stays distinguishable from a missing key.
    """
    maps = F.from_json("body", _array_schema(array_key, T.MapType(T.StringType(), T.StringType())))[array_key]
    elements = classified.filter(F.col("reason").isNull()).select(
        "run_id", F.explode(maps).alias("m")
    )
    elements = elements.select("run_id", F.col("m"))
    per_run = elements.groupBy("run_id").agg(F.count(F.lit(1)).alias("_elements"))
    seen = (
        elements.select("run_id", F.explode("m").alias("field", "value"))
        .groupBy("run_id", "field")
        .agg(F.count(F.lit(1)).alias("present"), F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("nulls"))
    )
    declared = per_run.select(
        "run_id", F.explode(F.array(*[F.lit(f) for f in PAYLOAD_BAR_FIELDS])).alias("field")
    )
    fields = seen.select("run_id", "field").unionByName(declared).distinct()
    return (
        fields.join(seen, ["run_id", "field"], "left")
        .join(per_run, "run_id")
        .select(
            "run_id",
            "field",
            F.col("field").isin(*PAYLOAD_BAR_FIELDS).alias("declared"),
            F.coalesce("present", F.lit(0)).cast("long").alias("present"),
            F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
            (F.col("_elements") - F.coalesce("present", F.lit(0))).cast("long").alias("missing"),
        )
    )


def coverage(classified: DataFrame) -> DataFrame:
    """Per ticker: fetches, good ones, failed ones, and the last good fetch time."""
    ok = F.col("reason").isNull()
    return classified.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(ok, F.lit(1))).alias("ok"),
        F.count(F.when(~ok, F.lit(1))).alias("failed"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_ok_fetched_at"),
    )


__all__ = [
    "classify",
    "clean",
    "coverage",
    "duplicates",
    "flatten",
    "is_finite",
    "partial",
    "quality_by_run",
    "raw_record",
    "schema_drift",
    "skipped",
]
