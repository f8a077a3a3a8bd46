"""Jobs that keep a bar store whole: restating, repairing and compacting it.

The live rules drop late updates, so a bar can lack minutes that arrived after all. The
first two jobs rebuild bars from the *final* candles instead: late updates count, and an
update made when its minute was over wins over a partial one.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.time import time_bucket
from barforge.operators import bars, updates
from barforge.operators.universe import configured_intervals, select_symbols
from barforge.plans.backfill import configured_bars
from barforge.plans.store_jobs import stored_bars
from barforge.schemas import CANDLE_MEASURES, SERIES, STORE_BAR_COLUMNS
from barforge.session import work_dir
from barforge.sources import feed
from barforge.sources.store import append_bars, read_store
from barforge.sources.tables import read_feed_config, read_history, read_messages, stage

BAR_KEY = ["market", "interval", "symbol", "timestamp"]


def changed_minutes(final: DataFrame, settled: DataFrame) -> DataFrame:
    """``market, symbol, timestamp`` of the ``final`` candles that ``settled`` lacks or holds
    with another value."""
    known = settled.select(*SERIES, "timestamp", F.struct(*CANDLE_MEASURES).alias("known"))
    same = reduce(lambda a, b: a & b, [F.col(m).eqNullSafe(F.col(f"known.{m}")) for m in CANDLE_MEASURES])
    joined = final.join(known, [*SERIES, "timestamp"], "left")
    return joined.where(F.col("known").isNull() | ~same).select(*SERIES, "timestamp")


def restated_bars(log: DataFrame, feed_config: DataFrame, settled: DataFrame | None = None) -> DataFrame:
    """Bars with changed minutes from a staged :func:`feed.dated_updates` log, see :func:`restate_bars`.
    ``settled`` may pass the candles that the live rules make of the log."""
    if settled is None:
        settled = updates.settle(log, updates.block_width(log))
    spark, folder = log.sparkSession, work_dir(log.sparkSession, "restate-bars")
    final = stage(spark, updates.latest_revision(log, prefer_final=True), f"{folder}/candles")
    intervals = configured_intervals(feed_config)
    changed = changed_minutes(final, settled).join(intervals, "market")
    bucket = time_bucket(F.col("timestamp"), F.col("interval_sec")).cast("long")
    changed = changed.groupBy(*SERIES, "interval", bucket.alias("timestamp")).agg(
        F.count(F.lit(1)).alias("changed_minutes")
    )
    rebuilt = bars.resample_per_market(final, intervals, bars.newest_minutes(log))
    return rebuilt.join(changed, BAR_KEY).select(*STORE_BAR_COLUMNS, "changed_minutes")


def _dated_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated updates of configured series of both logs, staged."""
    log = feed.dated_updates(read_messages(spark, data_dir), read_history(spark, data_dir))
    return stage(spark, select_symbols(log, read_feed_config(spark, data_dir)), work_dir(spark, "dated-log"))


def restate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of configured series that the live rules left with partial or missing minutes,
    with their values from the final candles and the number of ``changed_minutes``."""
    return restated_bars(_dated_log(spark, data_dir), read_feed_config(spark, data_dir))


def service_upkeep(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fill a store as the service does, then write the restated bars into it.

    A restated bar takes the place of the stored one, or is added if the service missed it;
    repeating the job changes nothing. Returns the store with ``changed_minutes``, 0 for bars
    that were not restated.
    """
    store_dir, cfg = store_dir or work_dir(spark, "service-upkeep"), read_feed_config(spark, data_dir)
    log = _dated_log(spark, data_dir)
    settled = stage(spark, updates.settle(log, updates.block_width(log)), work_dir(spark, "settled-candles"))
    append_bars(spark, configured_bars(log, cfg, settled).select(*STORE_BAR_COLUMNS), store_dir)
    restated = stage(spark, restated_bars(log, cfg, settled), work_dir(spark, "restated-bars"))
    append_bars(spark, restated.drop("changed_minutes"), store_dir, replace=True, staged=True)
    changed = F.coalesce("changed_minutes", F.lit(0)).cast("long").alias("changed_minutes")
    held = read_store(spark, store_dir).join(restated.select(*BAR_KEY, "changed_minutes"), BAR_KEY, "left")
    return held.select(*STORE_BAR_COLUMNS, changed)


def missing_bars(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``rebuilt`` bars that ``stored`` lacks between the first and the last bar it
    holds of their series and interval."""
    series = ["market", "interval", "symbol"]
    span = stored.groupBy(*series).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    inside = rebuilt.join(span, series).where((F.col("timestamp") > F.col("first")) & (F.col("timestamp") < F.col("last")))
    return inside.join(stored.select(*BAR_KEY), BAR_KEY, "left_anti").select(*STORE_BAR_COLUMNS)


def bar_store_repair(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fill the gaps of the stored bar tables from the landed logs.

    The bars found are appended to ``store_dir``, whose bars count as stored too, so a
    second run has nothing to add. Stored bars stay as they are. Returns the new bars.
    """
    store_dir = store_dir or work_dir(spark, "bar-store-repair")
    folder = work_dir(spark, "repair-log")
    log = feed.dated_updates(read_messages(spark, data_dir), read_history(spark, data_dir))
    log = stage(spark, log, f"{folder}/log")
    rebuilt = bars.resample_multi(updates.latest_revision(log, prefer_final=True), newest=bars.newest_minutes(log))
    stored = stored_bars(spark, data_dir).unionByName(read_store(spark, store_dir))
    found = stage(spark, missing_bars(rebuilt, stored), f"{folder}/bars")
    append_bars(spark, found, store_dir, staged=True)
    return found


def bar_store_compact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the stored bar tables with each bar once and few files per day.

    The result goes to ``out_dir``, a store of its own: the old tables are only read, so
    they stay whole whatever happens, and readers move over when the job is done.
    """
    out_dir = out_dir or work_dir(spark, "bar-store-compact")
    append_bars(spark, stored_bars(spark, data_dir).dropDuplicates(BAR_KEY), out_dir)
    return read_store(spark, out_dir)


def compact_store(spark: SparkSession, store_dir: str, out_dir: str) -> DataFrame:
    """Rewrite the store that a service has filled, as a new store in ``out_dir``.

    A running service adds small files to every table and to the log of its cursors with each
    append. The new store holds each bar once, as last restated, in few files per day, and one
    cursor per series and interval. The old store is only read; a job that failed half-way can be
    repeated. Tables of rejects and of run times stay where they are.
    """
    append_bars(spark, read_store(spark, store_dir).dropDuplicates(BAR_KEY), out_dir)
    return read_store(spark, out_dir)
