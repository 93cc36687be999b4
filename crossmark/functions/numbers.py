"""Number checks that stay inside whole-stage codegen."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col: Column | str) -> Column:
    """True when the value is a number: not null, not NaN and not +/- infinity.

    Spark orders NaN above every number and treats ``NaN = NaN`` as true, so
    this test must run before any comparison or average on the value.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
