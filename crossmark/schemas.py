"""Declared schemas and column orders shared by the operators."""

from pyspark.sql import types as T

#: Column order of a bar table.
BAR_COLUMNS = ["ticker", "datetime", "open", "high", "low", "close", "volume"]

#: Column order of a labelled bar table and of a CSV snapshot.
SIGNAL_COLUMNS = BAR_COLUMNS + ["mms", "status"]

#: The four labels of the crossover rule.
BUY, SELL, HOLD, NEUTRO = "BUY", "SELL", "HOLD", "NEUTRO"

BAR_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    BAR_SCHEMA.fields
    + [T.StructField("mms", T.DoubleType()), T.StructField("status", T.StringType())]
)

#: One element of a quote payload's bar array. Date and volume are read as doubles
#: so that vendors writing ``1200.0`` still give a value; they are cast afterwards.
PAYLOAD_BAR_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DoubleType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

#: The bar fields a payload element is expected to carry.
PAYLOAD_BAR_FIELDS = ["date", "open", "high", "low", "close", "volume"]

COMPACT_ALERT_COLUMNS = ["ticker", "datetime", "status", "close", "mms", "periodo_mms"]
