"""Column expressions: time buckets, number parsing and per-minute measures."""

from barforge.functions.measures import log_range, open_excursions
from barforge.functions.numbers import finite_double, integer_long
from barforge.functions.once import evaluate_once
from barforge.functions.time import (
    epoch_seconds,
    floor_div,
    interval_seconds,
    interval_seconds_col,
    ms_to_seconds,
    time_bucket,
)

__all__ = [
    "epoch_seconds", "evaluate_once", "finite_double", "floor_div", "integer_long", "interval_seconds",
    "interval_seconds_col", "log_range", "ms_to_seconds", "open_excursions", "time_bucket",
]
