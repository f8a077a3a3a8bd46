"""Epoch arithmetic. Time is integer epoch seconds throughout, and buckets align
to the Unix epoch, so no time zone is ever involved."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNIT_SECONDS = {"m": 60, "h": 3600, "d": 86400}
_INTERVAL = re.compile(r"^([0-9]+)([mhd])$")


def floor_div(col: Column, n: int) -> Column:
    """Integer division rounding toward minus infinity (Spark's ``div`` truncates)."""
    return ((col - F.pmod(col, F.lit(n))) / F.lit(n)).cast("long")


def time_bucket(col: Column, seconds) -> Column:
    """Start of the epoch-aligned bucket ``[start, start + seconds)`` holding ``col``.

    The remainder is taken as non-negative, so a time exactly on a boundary starts
    the new bucket. ``seconds`` may be an int or a column.
    """
    n = seconds if isinstance(seconds, Column) else F.lit(int(seconds))
    return col - F.pmod(col, n)


def ms_to_seconds(col: Column) -> Column:
    """Epoch milliseconds to whole epoch seconds, floored."""
    return floor_div(col, 1000)


def interval_seconds(name: str) -> int:
    """Length in seconds of an interval name such as ``5m`` or ``1h``."""
    m = _INTERVAL.match(name.strip())
    if not m:
        raise ValueError(f"unknown interval {name!r}")
    return int(m.group(1)) * _UNIT_SECONDS[m.group(2)]


def interval_seconds_col(col: Column) -> Column:
    """Column version of :func:`interval_seconds`; NULL for names it cannot read."""
    count = F.regexp_extract(col, r"^([0-9]+)([mhd])$", 1)
    unit = F.regexp_extract(col, r"^([0-9]+)([mhd])$", 2)
    per = F.when(unit == "m", 60).when(unit == "h", 3600).when(unit == "d", 86400)
    return F.when(count != "", count.cast("long") * per)


def epoch_seconds(df: DataFrame, name: str) -> Column:
    """Whole seconds since the epoch of a time column, read as UTC (floored).

    Wall-clock values (``timestamp_ntz``, ``date``) are converted from their
    calendar date and time of day, and instants (``timestamp``) directly, so the
    result never depends on the session time zone.
    """
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        return (
            F.unix_date(F.to_date(col)).cast("long") * F.lit(86400)
            + F.hour(col).cast("long") * 3600 + F.minute(col).cast("long") * 60 + F.second(col).cast("long")
        )
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast("long") * F.lit(86400)
    return F.unix_seconds(col)
