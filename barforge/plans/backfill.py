"""Batch jobs that build bars from the landed logs and append them to a store.

* :func:`history_backfill`: cold start from the landed history alone.
* :func:`incremental_resume`: restart from the cursors the stored bars imply,
  appending only bars after each series' own cursor.
* :func:`backfill_handover`: history and live logs merged on one delivery clock,
  so the overlap where both cover a minute settles to one candle.
* :func:`settle_candles`: the clean candle table itself, with rejects
  quarantined.

Jobs that write take the folders they write to; when none is given they use a
fresh folder under the session's checkpoint root and return what they wrote.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import bars, cursors, updates
from barforge.operators.universe import configured_intervals, select_symbols
from barforge.schemas import CANDLE_MEASURES, SERIES, STORE_BAR_COLUMNS
from barforge.session import work_dir
from barforge.sources import feed
from barforge.sources.store import append_bars as _append, append_candles, append_new, read_candles, read_store
from barforge.sources.tables import read_feed_config, read_history, read_messages, read_optional, stage
from barforge.plans.store_jobs import stored_bars

RUN_SECONDS = 6 * 3600
"""Time between scheduled runs; they start at whole multiples of it, in UTC."""


def configured_bars(log: DataFrame, feed_config: DataFrame, candles: DataFrame | None = None) -> DataFrame:
    """Closed, complete bars of the intervals configured for each market, from a
    staged update log of configured series. ``candles`` may pass the settled log."""
    if candles is None:
        candles = updates.settle(log, updates.block_width(log))
    return bars.resample_per_market(candles, configured_intervals(feed_config), bars.newest_minutes(log))


def quarantine(typed: DataFrame, rejects_dir: str, strict: bool = False) -> None:
    """Write the rejected landed rows of a typed log, with their reason, as their
    own table; a repeated run adds none twice. In strict mode the job fails on the
    first reject instead."""
    rejects = feed.rejects_of(typed)
    if strict:
        feed.fail_on_rejects(rejects)
    append_new(typed.sparkSession, rejects, rejects_dir, ["source", "seq", "pos"])


def _store_order(df: DataFrame) -> DataFrame:
    return df.select(*STORE_BAR_COLUMNS)


def history_bars(
    spark: SparkSession, history: DataFrame, feed_config: DataFrame, typed: DataFrame | None = None
) -> DataFrame:
    """Closed bars of configured series from a history log alone; a bar at epoch 0 is never kept,
    as cursors start there.

    ``typed`` may pass the history's staged :func:`feed.typed_log` so it is not
    decoded again.
    """
    if typed is None:
        typed = stage(spark, feed.typed_log(None, history), work_dir(spark, "history-log"))
    valid = select_symbols(feed.updates_of(typed), feed_config)
    return configured_bars(valid, feed_config).where("timestamp > 0")


def history_backfill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Cold-start backfill of the landed history into the bar store.

    Rejected rows go to ``<store>/_rejects``; bars are routed to their tables and
    appended replay-safely; the newest appended bar per series and interval is
    recorded. Returns the bars of this run as stored.
    """
    store_dir = store_dir or work_dir(spark, "history-backfill")
    history = read_history(spark, data_dir)
    typed = stage(spark, feed.typed_log(None, history), work_dir(spark, "history-log"))
    quarantine(typed, f"{store_dir}/_rejects", strict)
    built = history_bars(spark, history, read_feed_config(spark, data_dir), typed)
    _append(spark, _store_order(built), store_dir)
    return read_store(spark, store_dir)


def append_bars(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append the history backfill to an empty store, then replay the same batch:
    the store holds every bar once."""
    store_dir = store_dir or work_dir(spark, "append-bars")
    batch = _store_order(history_bars(spark, read_history(spark, data_dir), read_feed_config(spark, data_dir)))
    batch = batch.checkpoint(eager=True)
    _append(spark, batch, store_dir)
    _append(spark, batch, store_dir)
    return read_store(spark, store_dir)


def resume_bars(
    spark: SparkSession, history: DataFrame, stored: DataFrame, feed_config: DataFrame
) -> DataFrame:
    """Bars missing after each series' own cursors, from stored bars and history."""
    folder = work_dir(spark, "resume")
    cur = stage(spark, cursors.default_cursors(stored, feed_config), f"{folder}/cursors")
    resume = stage(spark, cursors.resume_points(cur, feed_config), f"{folder}/points")
    typed = feed.typed_log(None, cursors.fetched_since(history, resume)).join(resume, SERIES)
    typed = stage(spark, typed.where(F.col("timestamp") * 1000 >= F.col("resume_ms")).drop("resume_ms"), f"{folder}/log")
    return cursors.after_cursor(history_bars(spark, history, feed_config, typed), cur)


def incremental_resume(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Restart after a stop: append only the bars missing after each series'
    own cursors, read from the stored bar tables.

    The stored tables under ``data_dir`` are read, never written; the new bars are
    appended replay-safely to ``store_dir``, whose bars count for the cursors too, so
    a second run has nothing to add. Returns the new bars.
    """
    store_dir = store_dir or work_dir(spark, "incremental-resume")
    stored = stored_bars(spark, data_dir).unionByName(read_store(spark, store_dir))
    out = _store_order(resume_bars(spark, read_history(spark, data_dir), stored, read_feed_config(spark, data_dir)))
    out = stage(spark, out, work_dir(spark, "resumed-bars"))
    _append(spark, out, store_dir, staged=True)
    return out


def backfill_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and live updates on one delivery clock, settled, then closed bars.

    A minute present in both logs takes all its values from the update that
    arrived last.
    """
    m, h = read_messages(spark, data_dir), read_history(spark, data_dir)
    cfg = read_feed_config(spark, data_dir)
    valid = select_symbols(feed.union_updates(m, h), cfg)
    return _store_order(configured_bars(stage(spark, valid, work_dir(spark, "update-log")), cfg))


def scheduled_run(
    spark: SparkSession, log: DataFrame, feed_config: DataFrame, store_dir: str, run_at: int
) -> DataFrame:
    """Append the bars that have become due by ``run_at`` (epoch seconds).

    ``log`` holds :func:`feed.dated_updates`. The run sees what landed before its time and
    reads each series on from its cursors in the store. Returns the updates it read: with those
    that land later, they are all that the next run needs. ``_runs`` records which run
    appended each bar; it is written first, so a run that fails half-way can be repeated.
    """
    folder, bar_key = work_dir(spark, "scheduled-run"), ["market", "interval", "symbol", "timestamp"]
    cur = stage(spark, cursors.default_cursors(read_store(spark, store_dir), feed_config), f"{folder}/cursors")
    seen = log.where(F.unix_seconds("landed_at") < run_at).join(cursors.resume_points(cur, feed_config), SERIES)
    seen = stage(spark, seen.where(F.col("timestamp") * 1000 >= F.col("resume_ms")).drop("resume_ms"), f"{folder}/log")
    due = stage(spark, _store_order(cursors.after_cursor(configured_bars(seen, feed_config), cur)), f"{folder}/bars")
    append_new(spark, due.select(*bar_key, F.lit(run_at).cast("long").alias("run_at")), f"{store_dir}/_runs", bar_key)
    _append(spark, due, store_dir, staged=True)
    return seen


def _run_after(landed_at: str) -> Column:
    """Time of the first run that sees a row."""
    return ((F.floor(F.unix_seconds(landed_at) / RUN_SECONDS) + 1) * RUN_SECONDS).cast("long")


def scheduled_runs(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """All scheduled runs that the landed logs call for, one after the other.

    There is a run at the end of each six-hour slot in which something landed. It reads what
    landed in its slot and what the run before it left open, so each row is read in few runs.
    Returns the stored bars with ``run_at``, the time of the run that appended them.
    """
    store_dir, folder = store_dir or work_dir(spark, "scheduled-runs"), work_dir(spark, "dated-log")
    m, h, cfg = read_messages(spark, data_dir), read_history(spark, data_dir), read_feed_config(spark, data_dir)
    dated = select_symbols(feed.dated_updates(m, h), cfg)
    slots = dated.withColumn("run_at", _run_after("landed_at")).hint("rebalance", "run_at")
    slots.write.partitionBy("run_at").parquet(folder)
    log = spark.read.schema(slots.schema).parquet(folder)
    landed = m.select(_run_after("received_at").alias("at")).unionByName(h.select(_run_after("fetched_at").alias("at")))
    still_open = dated.limit(0)
    for (run_at,) in sorted(landed.distinct().collect()):
        arrived = log.where(F.col("run_at") == run_at).drop("run_at")
        still_open = scheduled_run(spark, still_open.unionByName(arrived), cfg, store_dir, run_at)
    runs = read_optional(
        spark, f"{store_dir}/_runs", "market string, interval string, symbol string, timestamp long, run_at long"
    )
    stored = read_store(spark, store_dir).join(runs, ["market", "interval", "symbol", "timestamp"])
    return stored.select("run_at", *STORE_BAR_COLUMNS)


def settle_candles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """The clean candle table of configured series, written partitioned by UTC
    date, with rejected landed rows quarantined beside it. A repeated run into the
    same folder changes nothing, unless newer revisions have landed: these take the
    place of the stored candles."""
    out_dir = out_dir or work_dir(spark, "settle-candles")
    m, h = read_messages(spark, data_dir), read_history(spark, data_dir)
    cfg = read_feed_config(spark, data_dir)
    folder = work_dir(spark, "settle-candles-log")
    typed = stage(spark, feed.typed_log(m, h), f"{folder}/typed")
    quarantine(typed, f"{out_dir}/rejects", strict)
    valid = select_symbols(feed.updates_of(typed), cfg)
    candles = stage(spark, updates.settle(valid, updates.block_width(valid)), f"{folder}/candles")
    append_candles(spark, candles, f"{out_dir}/candles")
    return read_candles(spark, f"{out_dir}/candles", candles.schema.add("date", "date")).select(
        *SERIES, "timestamp", *CANDLE_MEASURES
    )


def after_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of both logs (``resample_multi``) strictly after their own stored
    cursor: ``market, symbol, interval, timestamp``."""
    m, h = read_messages(spark, data_dir), read_history(spark, data_dir)
    log = stage(spark, feed.union_updates(m, h), work_dir(spark, "update-log"))
    built = bars.resample_multi(updates.settle(log, updates.block_width(log)), newest=bars.newest_minutes(log))
    cur = cursors.default_cursors(stored_bars(spark, data_dir), read_feed_config(spark, data_dir))
    return cursors.after_cursor(built, cur).select(*SERIES, "interval", "timestamp")
