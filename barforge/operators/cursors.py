"""Progress recovery from what the bar store already holds.

A *cursor* is the start of the newest stored bar of a series in one interval
table (0 when there is none). Reading history restarts one second after the
lowest cursor of a series, in milliseconds, so that every interval is rebuilt
from where it stopped; bars at or before their own cursor are then discarded,
which keeps a resumed run from writing a bucket twice.

All joins here are against dimension-sized tables (one row per configured
series or interval), which Spark broadcasts at run time when they are small.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.universe import configured_intervals, configured_series
from barforge.schemas import SERIES


def last_timestamps(stored: DataFrame, feed_config: DataFrame) -> DataFrame:
    """Newest stored bar start per configured series and configured interval
    that has stored rows: ``market, interval, symbol, last_timestamp``."""
    rows = stored.join(configured_series(feed_config), SERIES, "left_semi")
    rows = rows.join(configured_intervals(feed_config), ["market", "interval"], "left_semi")
    return rows.groupBy("market", "interval", "symbol").agg(
        F.max("timestamp").cast("long").alias("last_timestamp")
    )


def default_cursors(stored: DataFrame, feed_config: DataFrame) -> DataFrame:
    """A cursor for every configured series and interval of its market: its newest
    stored bar start, or 0 without bars."""
    grid = configured_series(feed_config).join(
        configured_intervals(feed_config).select("market", "interval"), "market"
    )
    last = last_timestamps(stored, feed_config)
    return grid.join(last, ["market", "interval", "symbol"], "left").select(
        "market", "interval", "symbol",
        F.coalesce(F.col("last_timestamp"), F.lit(0)).cast("long").alias("last_timestamp"),
    )


def resume_points(cursors: DataFrame, feed_config: DataFrame | None = None) -> DataFrame:
    """Per configured series: ``resume_ms`` = (lowest cursor + 1) * 1000.

    With ``feed_config``, series without any configured interval still get a row
    and resume from the start (1000).
    """
    per_series = cursors.groupBy(*SERIES).agg(F.min("last_timestamp").alias("low"))
    if feed_config is not None:
        per_series = configured_series(feed_config).join(per_series, SERIES, "left")
    return per_series.select(
        *SERIES, ((F.coalesce(F.col("low"), F.lit(0)) + 1) * 1000).cast("long").alias("resume_ms")
    )


def cursor_recovery(stored: DataFrame, feed_config: DataFrame) -> DataFrame:
    """Per configured series: newest stored 5m and 1h bar starts and the resume point."""
    series = configured_series(feed_config)
    per_table = stored.join(series, SERIES, "left_semi").groupBy(*SERIES).agg(
        F.max(F.when(F.col("interval") == "5m", F.col("timestamp"))).alias("last_5m"),
        F.max(F.when(F.col("interval") == "1h", F.col("timestamp"))).alias("last_1h"),
    )
    resume = resume_points(default_cursors(stored, feed_config), feed_config)
    return series.join(per_table, SERIES, "left").join(resume, SERIES, "left").select(
        *SERIES,
        F.coalesce("last_5m", F.lit(0)).cast("long").alias("last_5m"),
        F.coalesce("last_1h", F.lit(0)).cast("long").alias("last_1h"),
        "resume_ms",
    )


def after_cursor(bars: DataFrame, cursors: DataFrame) -> DataFrame:
    """Bars strictly after their own series' and interval's cursor (0 if none)."""
    keyed = bars.join(cursors, ["market", "interval", "symbol"], "left")
    keep = F.col("timestamp") > F.coalesce(F.col("last_timestamp"), F.lit(0))
    return keyed.where(keep).drop("last_timestamp")


CLOCK_SKEW_MS = 60_000
"""How far the collector's clock may be behind the exchange's."""


def fetched_since(history: DataFrame, resume: DataFrame) -> DataFrame:
    """The rows of series in ``resume`` that may hold a minute from their resume point on.

    A minute can't be fetched before it begins, so older fetches are left out by their time
    alone, before any JSON is parsed; the earliest resume point is pushed down to the scan.
    """
    first = resume.agg(F.min("resume_ms")).first()[0]
    if first is None:
        return history.limit(0)
    recent = history.where(F.col("fetched_at") >= F.timestamp_millis(F.lit(first - CLOCK_SKEW_MS)))
    may_hold = F.unix_millis("fetched_at") >= F.col("resume_ms") - CLOCK_SKEW_MS
    return recent.join(resume, SERIES).where(may_hold).select(*history.columns)


def scan_history(history: DataFrame, resume: DataFrame) -> DataFrame:
    """Landed history rows of configured series from their resume point on.

    Rows must be JSON arrays whose first item is an integer open time in ms; there
    is no end bound. Output: ``seq, pos, market, symbol, t, value``.
    """
    from barforge.functions.numbers import integer_long
    from barforge.sources.feed import one_json_value, strict_json

    parsed = strict_json(F.col("value"), "array<string>")
    t = F.when(one_json_value(F.col("value")) & (parsed["end"] == 1), integer_long(F.try_element_at(parsed["v"], F.lit(1))))
    rows = fetched_since(history, resume).select("seq", "pos", "market", "symbol", t.alias("t"), "value").where(
        F.col("t").isNotNull()
    )
    return rows.join(resume, SERIES).where(F.col("t") >= F.col("resume_ms")).select(
        "seq", "pos", "market", "symbol", "t", "value"
    )
