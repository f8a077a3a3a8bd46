"""Jobs over the whole landed history, the archive of older fetches included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.time import time_bucket
from barforge.operators import bars, outages, returns, updates
from barforge.operators.audits import DAY
from barforge.operators.states import merge_states, slot_states
from barforge.operators.universe import configured_intervals, select_symbols
from barforge.plans.backfill import quarantine
from barforge.plans.store_jobs import stored_bars
from barforge.schemas import BAR_MEASURES, CANDLE_MEASURES, SERIES, STORE_BAR_COLUMNS, stored_bars as bar_schema
from barforge.session import work_dir
from barforge.sources import feed
from barforge.sources.store import append_bars, append_candles, read_store
from barforge.sources.tables import read_all_history, read_feed_config, read_history, read_messages, read_optional, stage, table_path

CHUNK_CANDLES = 40_320
"""Candles per backfill chunk: 28 days of one-minute candles."""


def chunk_plan(series: DataFrame, chunk_candles: int = CHUNK_CANDLES) -> DataFrame:
    """Cut the span of each series into chunks of ``chunk_candles`` minutes.

    ``series`` holds ``market, symbol, first_ms, last_ms``. Columns: ``market, symbol,
    chunk_start_ms, chunk_end_ms``.
    """
    span = chunk_candles * 60_000
    starts = F.explode(F.sequence("first_ms", "last_ms", F.lit(span)))
    return series.select(*SERIES, starts.alias("chunk_start_ms")).withColumn("chunk_end_ms", F.col("chunk_start_ms") + span - 1)


def backfill_chunks(
    spark: SparkSession, data_dir: str, chunk_candles: int = CHUNK_CANDLES, out_dir: str | None = None
) -> DataFrame:
    """Backfill the candles of every configured series in chunks of 28 days.

    A series' chunks start at its first landed minute. The latest revision of every landed
    minute is written to ``<out_dir>/candles`` with the ``chunk_start_ms`` of its chunk; after
    newer fetches, a repeated run replaces what they revise. All series and chunks are built in
    parallel. Returns the chunks with their numbers of candles:
    ``market, symbol, chunk_start_ms, chunk_end_ms, candles``.
    """
    out_dir, folder = out_dir or work_dir(spark, "backfill-chunks"), work_dir(spark, "backfill-chunks-log")
    typed = stage(spark, feed.typed_log(None, read_all_history(spark, data_dir)), f"{folder}/log")
    quarantine(typed, f"{out_dir}/rejects")
    rows = select_symbols(feed.updates_of(typed), read_feed_config(spark, data_dir))
    ms = F.col("timestamp") * 1000
    spans = stage(spark, rows.groupBy(*SERIES).agg(F.min(ms).alias("first_ms"), F.max(ms).alias("last_ms")), f"{folder}/spans")
    start = ms - F.pmod(ms - F.col("first_ms"), F.lit(chunk_candles * 60_000))
    candles = updates.latest_revision(rows).join(spans, SERIES).withColumn("chunk_start_ms", start)
    candles = candles.select(*SERIES, "chunk_start_ms", "timestamp", "seq", "pos", *CANDLE_MEASURES)
    candles = stage(spark, candles, f"{folder}/candles")
    append_candles(spark, candles, f"{out_dir}/candles")
    counts = candles.groupBy(*SERIES, "chunk_start_ms").agg(F.count(F.lit(1)).alias("candles"))
    return chunk_plan(spans, chunk_candles).join(counts, [*SERIES, "chunk_start_ms"], "left").select(
        *SERIES, "chunk_start_ms", "chunk_end_ms", F.coalesce("candles", F.lit(0)).cast("long").alias("candles")
    )


def bar_store_prepend(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Extend the stored bars backwards with the bars that are older than all stored ones.

    The stored tables under ``data_dir`` are read, never written; the bars found are appended
    to ``store_dir``, whose bars count as stored too. A series and interval without stored bars
    gets all of its bars. Returns the new bars.
    """
    store_dir, folder = store_dir or work_dir(spark, "bar-store-prepend"), work_dir(spark, "prepend-log")
    cfg, key = read_feed_config(spark, data_dir), ["market", "interval", "symbol"]
    typed = stage(spark, feed.typed_log(None, read_all_history(spark, data_dir)), f"{folder}/log")
    quarantine(typed, f"{store_dir}/_rejects")
    log = select_symbols(feed.updates_of(typed), cfg)
    built = bars.resample_per_market(updates.latest_revision(log), configured_intervals(cfg), bars.newest_minutes(log))
    stored = stored_bars(spark, data_dir).unionByName(read_store(spark, store_dir))
    oldest = stored.groupBy(*key).agg(F.min("timestamp").alias("oldest"))
    older = built.join(oldest, key, "left").where("timestamp > 0 AND (oldest IS NULL OR timestamp < oldest)")
    older = stage(spark, older.select(*STORE_BAR_COLUMNS), f"{folder}/bars")
    append_bars(spark, older, store_dir, staged=True)
    return older


def daily_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily bars of all series over the whole landed history and the live feed.

    Minutes are the final ones: an update made when its minute was over wins over a partial one.
    The 5-minute states that the bars are merged from are written to ``<out_dir>/states``;
    :func:`barforge.operators.states.merge_states` builds bars of other lengths from them.
    """
    out_dir = out_dir or work_dir(spark, "daily-bars")
    log = feed.dated_updates(read_messages(spark, data_dir), read_all_history(spark, data_dir))
    states = stage(spark, slot_states(updates.latest_revision(log, prefer_final=True)), f"{out_dir}/states")
    newest = states.groupBy(*SERIES).agg(time_bucket(F.max("timestamp"), DAY).alias("newest"))
    closed = merge_states(states, DAY).join(newest, SERIES).where(F.col("timestamp") < F.col("newest"))
    return closed.na.drop("any", subset=BAR_MEASURES).select(*SERIES, "timestamp", *BAR_MEASURES)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of each market's live feed and gaps of its series, with the minutes fetched since."""
    minute = time_bucket(F.col("timestamp"), 60).alias("timestamp")
    log = feed.union_updates(read_messages(spark, data_dir), read_history(spark, data_dir)).select("source", *SERIES, minute)
    log = stage(spark, log.distinct(), work_dir(spark, "feed-minutes"))
    live, fetched = (log.where(F.col("source") == s).drop("source") for s in ("live", "history"))
    return outages.feed_outages(live, fetched)


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations of hourly returns between the symbols of a market, from the stored hourly bars."""
    stored = read_optional(spark, table_path(data_dir, "bars_1h"), bar_schema(True))
    found = stage(spark, returns.hourly_returns(stored), work_dir(spark, "hourly-returns"))
    return returns.return_correlations(found)
