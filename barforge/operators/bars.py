"""Resampling one-minute candles into feature bars.

A bar summarises the candles of one series inside one epoch-aligned bucket.
Absent minutes are not filled: means divide by the candles present, and an empty
bucket gives no bar. The measures are:

* ``op``/``cl``: open of the earliest and close of the latest candle. These are
  positional: a NULL there is kept, not skipped.
* ``hi``/``lo``: extremes. Sums of ``volume``, ``amount``, ``trades``,
  ``buy_volume``, ``buy_amount``, 0 when all are NULL.
* ``twap``: plain mean of closes. ``twap_5m`` (intervals above five minutes
  only): mean of the last close of each five-minute slot holding candles.
* ``cl_std``: sample standard deviation of closes. ``cl_diff_std``: sample
  standard deviation of close-to-close changes *inside the bucket*; the first
  candle, or one whose previous close is NULL, uses its own open instead. Both
  are 0 with fewer than two values.
* ``hi_twap``/``lo_twap``: means of highs and lows. ``hi_op_max``/``lo_op_min``:
  **means** of high-minus-open and low-minus-open, despite their names.
* ``ln_hi_lo_mean``/``ln_hi_lo_sqr_mean``: means of the log range and its square.

Longer bars are always built from candles, never rolled up from shorter bars:
gaps make a mean of means wrong, and ``cl_diff_std`` restarts per bucket.

All intervals that divide the longest one share a single shuffle on
``(market, symbol, longest bucket)``; the per-bucket windows and aggregates
then run without another exchange, and no bucket holds more than
``interval / 60`` candles.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.measures import log_range, open_excursions
from barforge.functions.time import interval_seconds, time_bucket
from barforge.schemas import BAR_MEASURES, MULTI_BAR_COLUMNS, SERIES

DEFAULT_INTERVALS = ("5m", "1h")
SLOT_SECONDS = 300
"""Length of the slot whose last close feeds ``twap_5m``."""


def minute_features(candles: DataFrame) -> DataFrame:
    """Add ``hi_op``, ``lo_op``, ``ln_hi_lo`` and ``ln_hi_lo_sqr`` to each candle."""
    hi_op, lo_op = open_excursions(F.col("hi"), F.col("lo"), F.col("op"))
    ln, ln_sqr = log_range(F.col("hi"), F.col("lo"))
    return candles.select(
        "*", hi_op.alias("hi_op"), lo_op.alias("lo_op"),
        ln.alias("ln_hi_lo"), ln_sqr.alias("ln_hi_lo_sqr"),
    )


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def bar_aggregates(with_twap_5m: bool) -> list[Column]:
    """The nineteen measures as aggregate expressions over one bucket's candles.

    Expects the columns added by :func:`minute_features`, plus ``cl_diff`` and,
    when ``with_twap_5m``, ``is_slot_close``.
    """
    twap_5m = (
        F.avg(F.when(F.col("is_slot_close"), F.col("cl"))) if with_twap_5m
        else F.lit(None).cast("double")
    )
    exprs = {
        "op": F.min_by("op", "timestamp"),
        "hi": F.max("hi"),
        "lo": F.min("lo"),
        "cl": F.max_by("cl", "timestamp"),
        "volume": _zero_if_null(F.sum("volume")),
        "amount": _zero_if_null(F.sum("amount")),
        "trades": _zero_if_null(F.sum("trades")),
        "buy_volume": _zero_if_null(F.sum("buy_volume")),
        "buy_amount": _zero_if_null(F.sum("buy_amount")),
        "twap": F.avg("cl"),
        "twap_5m": twap_5m,
        "cl_std": _zero_if_null(F.stddev_samp("cl")),
        "cl_diff_std": _zero_if_null(F.stddev_samp("cl_diff")),
        "hi_twap": F.avg("hi"),
        "lo_twap": F.avg("lo"),
        "hi_op_max": F.avg("hi_op"),
        "lo_op_min": F.avg("lo_op"),
        "ln_hi_lo_mean": F.avg("ln_hi_lo"),
        "ln_hi_lo_sqr_mean": F.avg("ln_hi_lo_sqr"),
    }
    return [exprs[m].cast("double").alias(m) for m in BAR_MEASURES]


def _interval_pairs(intervals) -> list[tuple[str, int]]:
    if isinstance(intervals, dict):
        return [(k, int(v)) for k, v in intervals.items()]
    return [(name, interval_seconds(name)) for name in intervals]


def _coarse_seconds(pairs: list[tuple[str, int]]) -> int | None:
    longest = max(n for _, n in pairs)
    return longest if all(longest % n == 0 for _, n in pairs) else None


def _check_intervals(pairs: list[tuple[str, int]]) -> None:
    for name, n in pairs:
        if n <= 0 or n % 60:
            raise ValueError(f"interval {name!r} is not a whole number of minutes")
        if n > SLOT_SECONDS and n % SLOT_SECONDS:
            raise ValueError(f"interval {name!r} longer than 5m must be a multiple of 5m")


def _resample_nested(base: DataFrame, pairs: list[tuple[str, int]], coarse: int) -> DataFrame:
    """All intervals dividing ``coarse`` in one exchange, one window and one aggregate.

    Candles are clustered by ``(market, symbol, coarse bucket)``. One window
    ordered by time gives each candle its neighbours; for each interval the
    previous close only counts when it lies in the same bucket, and a candle
    closes its five-minute slot when the next candle is in another slot. The
    per-interval rows are then produced by an explode and aggregated on keys
    that extend the clustering, so no further shuffle is needed.
    """
    ts = F.col("timestamp")
    c = base.withColumn("coarse", time_bucket(ts, coarse))
    w = Window.partitionBy(*SERIES, "coarse").orderBy("timestamp")
    c = c.select(
        "*", F.lag("timestamp").over(w).alias("prev_ts"), F.lag("cl").over(w).alias("prev_cl"),
        F.lead("timestamp").over(w).alias("next_ts"),
    )
    slot = time_bucket(ts, SLOT_SECONDS)
    slot_close = F.col("next_ts").isNull() | (time_bucket(F.col("next_ts"), SLOT_SECONDS) != slot)
    specs = []
    for name, n in pairs:
        bucket = time_bucket(ts, n)
        same = F.col("prev_ts").isNotNull() & (time_bucket(F.col("prev_ts"), n) == bucket)
        specs.append(F.struct(
            F.lit(name).alias("interval"), F.lit(n).cast("long").alias("interval_sec"),
            bucket.alias("bucket"),
            (F.col("cl") - F.coalesce(F.when(same, F.col("prev_cl")), F.col("op"))).alias("cl_diff"),
            (slot_close & F.lit(n > SLOT_SECONDS)).alias("is_slot_close"),
        ))
    x = c.select("*", F.explode(F.array(*specs)).alias("iv")).select(
        *[col for col in c.columns if col not in ("prev_ts", "prev_cl", "next_ts")],
        *[F.col(f"iv.{f}").alias(f) for f in ("interval", "interval_sec", "bucket", "cl_diff", "is_slot_close")],
    )
    with_5m = any(n > SLOT_SECONDS for _, n in pairs)
    bars = x.groupBy(*SERIES, "coarse", "interval", "interval_sec", "bucket").agg(*bar_aggregates(with_5m))
    return bars.select(
        *SERIES, "interval", "interval_sec", F.col("bucket").cast("long").alias("timestamp"), *BAR_MEASURES
    )


def resample(candles: DataFrame, intervals=DEFAULT_INTERVALS) -> DataFrame:
    """Every bar of every interval, newest buckets and NULL measures included.

    ``intervals`` is a list of names (``5m``, ``1h``, any whole number of
    minutes, multiples of 5m above 5m) or a name -> seconds mapping. Output:
    ``market, symbol, interval, interval_sec, timestamp`` (bucket start) and the
    nineteen measures; ``twap_5m`` is NULL for intervals of five minutes or less.
    """
    pairs = _interval_pairs(intervals)
    _check_intervals(pairs)
    base = minute_features(candles)
    coarse = _coarse_seconds(pairs)
    if coarse is not None:
        return _resample_nested(base, pairs, coarse)
    parts = [_resample_nested(base, [pair], pair[1]) for pair in pairs]
    return reduce(DataFrame.unionByName, parts)


def bars_from_buckets(candles: DataFrame, extra_aggs: list[Column] = ()) -> DataFrame:
    """Bars of candles already tagged with ``interval``, ``interval_sec`` and
    ``bucket`` (one copy of a candle per interval), as released by the live job.

    Uses the same measure expressions as :func:`resample`.
    """
    keys = [*SERIES, "interval", "interval_sec", "bucket"]
    w = Window.partitionBy(*keys).orderBy("timestamp")
    nxt = F.lead("timestamp").over(w)
    slot = time_bucket(F.col("timestamp"), SLOT_SECONDS)
    c = minute_features(candles).select(
        "*",
        (F.col("cl") - F.coalesce(F.lag("cl").over(w), F.col("op"))).alias("cl_diff"),
        ((nxt.isNull() | (time_bucket(nxt, SLOT_SECONDS) != slot)) & (F.col("interval_sec") > SLOT_SECONDS))
        .alias("is_slot_close"),
    )
    out = c.groupBy(*keys).agg(*bar_aggregates(True), *extra_aggs)
    return out.withColumnRenamed("bucket", "timestamp")


def newest_minutes(updates: DataFrame) -> DataFrame:
    """Newest minute per series: ``market, symbol, newest_minute``.

    Taken over all valid updates, because the newest update of a series is
    never late, so it equals the newest settled candle.
    """
    return updates.groupBy(*SERIES).agg(F.max("timestamp").alias("newest_minute"))


def closed_bars(bars: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """Withhold each series' newest bucket per interval.

    A bucket is closed only when a later bucket of the same series exists; other
    series and wall time never close it. ``newest`` (from
    :func:`newest_minutes`) gives each series' newest minute; without it the
    newest bucket is aggregated from ``bars`` themselves. Either side is one row
    per series, joined back on the series key (broadcast at run time when small).
    """
    if newest is not None:
        closed = bars.join(newest, SERIES).where(
            F.col("timestamp") + F.col("interval_sec") <= F.col("newest_minute")
        )
        return closed.drop("newest_minute")
    keys = [*SERIES, "interval"]
    last = bars.groupBy(*keys).agg(F.max("timestamp").alias("newest_bucket"))
    return (
        bars.join(last, keys)
        .where(F.col("timestamp") < F.col("newest_bucket"))
        .drop("newest_bucket")
    )


def complete_mask() -> Column:
    """True when a bar has no NULL measure (``twap_5m`` counts only above 5m)."""
    cond = reduce(lambda a, b: a & b, [F.col(m).isNotNull() for m in BAR_MEASURES if m != "twap_5m"])
    return cond & (F.col("twap_5m").isNotNull() | (F.col("interval_sec") <= SLOT_SECONDS))


def drop_null_bars(bars: DataFrame) -> DataFrame:
    """Drop bars with a NULL measure. Infinities are values and pass."""
    return bars.where(complete_mask())


def resample_multi(candles: DataFrame, intervals=DEFAULT_INTERVALS, newest: DataFrame | None = None) -> DataFrame:
    """Closed, complete bars of every interval in one frame (``MULTI_BAR_COLUMNS``).

    Newest buckets are withheld *before* NULL bars are dropped, so a NULL newest
    bar never holds back the one before it.
    """
    return drop_null_bars(closed_bars(resample(candles, intervals), newest)).select(*MULTI_BAR_COLUMNS)


def resample_per_market(
    candles: DataFrame, market_intervals: DataFrame, newest: DataFrame | None = None
) -> DataFrame:
    """Closed, complete bars for the intervals configured per market.

    ``market_intervals`` holds ``(market, interval, interval_sec)``; bars of an
    interval not configured for their market are removed before anything is
    written. Buckets are still computed in one shared shuffle.
    """
    names = [r["interval"] for r in market_intervals.select("interval").distinct().collect()]
    if not names:
        return candles.sparkSession.createDataFrame([], resample_multi(candles).schema)
    bars = resample(candles, sorted(set(names), key=interval_seconds))
    bars = bars.join(market_intervals.select("market", "interval"), ["market", "interval"], "left_semi")
    return drop_null_bars(closed_bars(bars, newest)).select(*MULTI_BAR_COLUMNS)


def close_diff(candles: DataFrame, intervals=DEFAULT_INTERVALS) -> DataFrame:
    """``cl_diff`` of every candle for every interval (restarting per bucket)."""
    pairs = _interval_pairs(intervals)
    parts = []
    for name, n in pairs:
        c = candles.withColumn("bucket", time_bucket(F.col("timestamp"), n))
        w = Window.partitionBy(*SERIES, "bucket").orderBy("timestamp")
        parts.append(c.select(
            *SERIES, F.lit(name).alias("interval"), "timestamp",
            (F.col("cl") - F.coalesce(F.lag("cl").over(w), F.col("op"))).alias("cl_diff"),
        ))
    return reduce(DataFrame.unionByName, parts)


def slot_close(candles: DataFrame) -> DataFrame:
    """Mark the last present minute of each five-minute slot of each series."""
    slot = time_bucket(F.col("timestamp"), SLOT_SECONDS)
    c = candles.select(*SERIES, "timestamp", slot.alias("slot"))
    w = Window.partitionBy(*SERIES, "slot").orderBy("timestamp")
    return c.select(*SERIES, "timestamp", "slot", F.lead("timestamp").over(w).isNull().alias("is_slot_close"))


def time_buckets(candles: DataFrame, intervals=DEFAULT_INTERVALS) -> DataFrame:
    """One row per candle and interval with the candle's bucket start."""
    pairs = _interval_pairs(intervals)
    spec = F.explode(F.array(*[
        F.struct(F.lit(name).alias("interval"), F.lit(n).cast("long").alias("n")) for name, n in pairs
    ]))
    c = candles.select(*SERIES, "timestamp", spec.alias("iv"))
    return c.select(
        *SERIES, "timestamp", F.col("iv.interval").alias("interval"),
        time_bucket(F.col("timestamp"), F.col("iv.n")).alias("bucket"),
    )
