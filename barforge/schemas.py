"""Declared schemas and column lists shared by every job.

Tables are always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

SERIES = ["market", "symbol"]
"""Key of one time series: a symbol on one market."""

CANDLE_MEASURES = [
    "op", "hi", "lo", "cl", "volume", "amount", "trades", "buy_volume", "buy_amount",
]
"""The nine measures of a one-minute candle, in landed order."""

BAR_MEASURES = [
    "op", "hi", "lo", "cl", "volume", "amount", "trades", "buy_volume", "buy_amount",
    "twap", "twap_5m", "cl_std", "cl_diff_std", "hi_twap", "lo_twap",
    "hi_op_max", "lo_op_min", "ln_hi_lo_mean", "ln_hi_lo_sqr_mean",
]
"""The nineteen measures of a bar, in stored order. ``twap_5m`` exists only for
intervals longer than five minutes."""

UPDATE_COLUMNS = ["source", "market", "symbol", "seq", "pos", "timestamp", *CANDLE_MEASURES]
"""A typed candle update: one revision of one minute, with its delivery number
``seq`` and its position ``pos`` inside that delivery."""

MULTI_BAR_COLUMNS = ["market", "symbol", "interval", "timestamp", *BAR_MEASURES]
STORE_BAR_COLUMNS = ["market", "interval", "symbol", "timestamp", *BAR_MEASURES]

_D = T.DoubleType()
_L = T.LongType()
_S = T.StringType()


def _fields(*pairs):
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


MESSAGES = _fields(("seq", _L), ("market", _S), ("received_at", T.TimestampType()), ("value", _S))
"""Landed live feed: one raw JSON message per row, numbered by delivery."""

HISTORY = _fields(
    ("seq", _L), ("pos", _L), ("market", _S), ("symbol", _S),
    ("fetched_at", T.TimestampType()), ("value", _S),
)
"""Landed history fetches: one JSON array of twelve items per row."""

FEED_CONFIG = _fields(("market", _S), ("assets", _S), ("intervals", _S), ("quote", _S))
MONITORS = _fields(("tag", _S), ("start_at", _L), ("start_time", _L), ("interval_sec", _L))
PINGS = _fields(("tag", _S), ("ping_at", _L))


def stored_bars(with_twap_5m: bool) -> T.StructType:
    """Schema of a stored bar table; five-minute tables carry no ``twap_5m``."""
    names = [m for m in BAR_MEASURES if with_twap_5m or m != "twap_5m"]
    return _fields(("timestamp", _L), *[(m, _D) for m in names], ("symbol", _S), ("market", _S))


UPDATES = _fields(
    ("source", _S), ("market", _S), ("symbol", _S), ("seq", _L), ("pos", _L), ("timestamp", _L),
    *[(m, _D) for m in CANDLE_MEASURES],
)
