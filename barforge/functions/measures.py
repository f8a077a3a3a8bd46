"""Per-minute derived measures that feed the bar means."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def open_excursions(hi: Column, lo: Column, op: Column) -> tuple[Column, Column]:
    """``(hi - op, lo - op)``: how far the high and the low lie from the open."""
    return hi - op, lo - op


def log_range(hi: Column, lo: Column) -> tuple[Column, Column]:
    """``ln(hi / lo)`` and its square.

    A minute whose high or low is zero or NULL has no log range (NULL), never an
    infinity, so it is skipped by the bar means instead of poisoning them.
    """
    ln = F.when((hi != 0) & (lo != 0), F.log(F.try_divide(hi, lo)))
    return ln, ln * ln
