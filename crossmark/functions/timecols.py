"""Time expressions that never depend on the session time zone.

Market data is kept as zone-less UTC wall times (``timestamp_ntz``). Casting a
``timestamp`` to ``timestamp_ntz`` would shift it by the session zone, so the
conversions here go through epoch microseconds instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch_ntz() -> Column:
    """The epoch as a zone-less timestamp literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")

_MICROS_PER_MINUTE = 60 * 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall(ts: Column | str) -> Column:
    """A ``timestamp`` instant as its zone-less UTC wall time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch_ntz())


def wall_to_utc_instant(wall: Column | str) -> Column:
    """A zone-less UTC wall time as a ``timestamp`` instant."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch_ntz(), _col(wall)))


def epoch_seconds_to_wall(seconds: Column | str) -> Column:
    """Epoch seconds as a zone-less UTC wall time; null stays null."""
    return F.timestamp_add("SECOND", _col(seconds), epoch_ntz())


def bucket_start(ts: Column | str, minutes: int | Column) -> Column:
    """Start of the epoch-aligned bucket of ``minutes`` holding instant ``ts``.

    The result is a zone-less UTC wall time. A 1440-minute bucket is a UTC
    calendar day.
    """
    width = (
        F.lit(minutes * _MICROS_PER_MINUTE)
        if isinstance(minutes, int)
        else minutes.cast("long") * F.lit(_MICROS_PER_MINUTE)
    )
    micros = F.unix_micros(_col(ts))
    start = F.floor(micros / width).cast("long") * width
    return F.timestamp_add("MICROSECOND", start, epoch_ntz())


def run_stamp(ts: Column | str, zone: str = "America/Sao_Paulo") -> Column:
    """The run stamp ``yyyy-MM-dd_HH-mm-ss`` of instant ``ts`` in ``zone``.

    Fractions of a second are dropped.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall(ts))
    return F.date_format(local, "yyyy-MM-dd_HH-mm-ss")


def stamp_to_utc_wall(stamp: Column | str, zone: str = "America/Sao_Paulo") -> Column:
    """Invert :func:`run_stamp`: a stamp read as ``zone`` local time, as UTC wall time."""
    local = F.to_timestamp_ntz(_col(stamp), F.lit("yyyy-MM-dd_HH-mm-ss"))
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local)


def utc_instant(at) -> Column:
    """A ``datetime`` as a ``timestamp`` literal; a naive value is read as UTC."""
    import datetime as dt

    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP'{at:%Y-%m-%d %H:%M:%S.%f}+00:00'")


def utc_wall_literal(at) -> Column:
    """A ``datetime`` as a ``timestamp_ntz`` literal; an aware value is first put in UTC."""
    import datetime as dt

    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ'{at:%Y-%m-%d %H:%M:%S.%f}'")
