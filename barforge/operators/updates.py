"""Settling the update log into candles.

An update is one revision of one minute of a series, numbered by its delivery
``seq`` and its position ``pos`` in that delivery. Settling has two steps:

* :func:`drop_late` removes an update when the same series already showed a
  newer minute in an *earlier* delivery. Equal minutes pass, and updates of one
  delivery never drop each other.
* :func:`latest_revision` keeps, per series and minute, the whole update with the
  greatest ``(seq, pos)``. Values are never mixed across updates.

Both are written so that no series has to fit in one task: a series may carry a
large share of all rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.time import time_bucket
from barforge.schemas import CANDLE_MEASURES, SERIES

DEFAULT_ROWS_PER_BLOCK = 4_000_000
"""Target number of updates per delivery block in :func:`drop_late`."""


def block_width(*frames: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> int:
    """Width, in ``seq`` units, of delivery blocks holding about ``rows_per_block`` rows.

    Computed from the ``seq`` columns of the given frames with one small
    aggregate per frame (min, max and count only). Pass raw landed logs rather
    than decoded updates so that only one column is scanned.
    """
    lo = hi = None
    n = 0
    for df in frames:
        r = df.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count("seq").alias("n")).first()
        if r["n"]:
            lo = r["lo"] if lo is None else min(lo, r["lo"])
            hi = r["hi"] if hi is None else max(hi, r["hi"])
            n += r["n"]
    if not n:
        return 1
    span = hi - lo + 1
    blocks = max(1, -(-n // rows_per_block))
    return max(1, -(-span // blocks))


def with_prior_newest(updates: DataFrame, width: int | None = None) -> DataFrame:
    """Add ``prior_newest``: the greatest ``timestamp`` among the same series'
    updates with a smaller ``seq`` (NULL if there is none).

    This is a prefix maximum over deliveries. It runs as a two-level scan so a
    hot series is split across tasks: updates are cut into blocks of consecutive
    ``seq`` values; one small aggregate gives each (series, block) its newest
    minute, a window over those block rows gives the newest minute of all
    earlier blocks, and a window inside each (series, block) finishes the scan.
    """
    if width is None:
        width = block_width(updates)
    block = F.col("seq") - F.pmod(F.col("seq"), F.lit(int(width)))
    blocked = updates.withColumn("block", block)
    # Block maxima are combined map-side, so only one row per (series, block)
    # and task is shuffled; the scan below shares one exchange on (series, block)
    # between the join and the window. The input is read twice (pass a stored
    # or staged update log, not a JSON decode).
    per_block = blocked.groupBy(*SERIES, "block").agg(F.max("timestamp").alias("block_newest"))
    earlier = Window.partitionBy(*SERIES).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(
        *SERIES, "block", F.max("block_newest").over(earlier).alias("before_block")
    )
    inside = (
        Window.partitionBy(*SERIES, "block").orderBy("seq")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    joined = blocked.join(per_block, [*SERIES, "block"])
    prior = F.greatest(F.col("before_block"), F.max("timestamp").over(inside))
    return joined.withColumn("prior_newest", prior).drop("block", "before_block")


def in_time(marked: DataFrame) -> DataFrame:
    """The updates of a log marked by :func:`with_prior_newest` that :func:`drop_late` keeps."""
    return marked.where(F.col("prior_newest").isNull() | (F.col("timestamp") >= F.col("prior_newest")))


def drop_late(updates: DataFrame, width: int | None = None) -> DataFrame:
    """Updates not older than their series' newest minute of an earlier delivery."""
    return in_time(with_prior_newest(updates, width)).select(*updates.columns)


def late_updates(updates: DataFrame, width: int | None = None) -> DataFrame:
    """The updates :func:`drop_late` removes, with ``lag`` = newest earlier minute
    minus their own minute, in seconds (always positive)."""
    marked = with_prior_newest(updates, width)
    late = marked.where(F.col("timestamp") < F.col("prior_newest"))
    return late.select(*updates.columns, (F.col("prior_newest") - F.col("timestamp")).alias("lag"))


def closings(marked: DataFrame, intervals: DataFrame) -> DataFrame:
    """The updates of a log marked by :func:`with_prior_newest` that closed a bucket, with
    its ``interval`` and start as ``timestamp``.

    An update with a new minute closes the bucket of the newest minute before it, if it lies
    beyond that bucket; buckets in between hold nothing. Meant for logs whose deliveries hold
    one update each. ``intervals`` holds ``market, interval, interval_sec``.
    """
    marked = marked.where(F.col("timestamp") > F.col("prior_newest")).join(intervals, "market")
    bucket = time_bucket(F.col("prior_newest"), F.col("interval_sec"))
    return marked.where(bucket + F.col("interval_sec") <= F.col("timestamp")).withColumn("timestamp", bucket)


def latest_revision(updates: DataFrame, keep_source: bool = False, prefer_final: bool = False) -> DataFrame:
    """One candle per (market, symbol, timestamp): the update with the greatest
    ``(seq, pos)``, taken whole. With ``prefer_final``, updates marked ``final`` win over
    all others, so that a partial minute never replaces a complete one.

    Written as a grouped ``max`` of a struct led by ``(seq, pos)``, so revisions
    of a minute are combined map-side before the shuffle.
    """
    extra = ["source"] if keep_source else []
    first = ["final"] if prefer_final else []
    best = F.max(F.struct(*first, "seq", "pos", *CANDLE_MEASURES, *extra)).alias("w")
    out = updates.groupBy(*SERIES, "timestamp").agg(best)
    return out.select(
        *SERIES, "timestamp", *[F.col(f"w.{c}").alias(c) for c in ["seq", "pos", *CANDLE_MEASURES, *extra]]
    )


def settle(updates: DataFrame, width: int | None = None, keep_source: bool = False) -> DataFrame:
    """Late drop, then latest revision: the clean candle table of an update log."""
    return latest_revision(drop_late(updates, width), keep_source=keep_source)


def order_series(candles: DataFrame) -> DataFrame:
    """Number each series' candles by time, 1-based, without holes.

    The rank is a per-series count of earlier candles: per-minute counts are
    summed per hour, a running sum over hours gives each hour's offset, and a
    window inside each hour finishes the rank. No task holds a whole series.
    """
    hour = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(3600))
    c = candles.select(*SERIES, "timestamp").withColumn("hour", hour)
    per_hour = c.groupBy(*SERIES, "hour").agg(F.count(F.lit(1)).alias("n_hour"))
    before = Window.partitionBy(*SERIES).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    per_hour = per_hour.select(
        *SERIES, "hour", F.coalesce(F.sum("n_hour").over(before), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy(*SERIES, "hour").orderBy("timestamp")
    ranked = c.join(per_hour, [*SERIES, "hour"]).select(
        *SERIES, "timestamp", (F.col("offset") + F.row_number().over(inside)).cast("long").alias("n")
    )
    return ranked
