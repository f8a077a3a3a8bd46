"""Live jobs over the landed message log, each run as a stream to completion.

Each job first lands ``candle_messages`` from ``data_dir`` in ``seq`` order, in slices of bounded
size, and follows them one slice a micro-batch. It writes into a fresh folder under the
session's checkpoint root and returns what it wrote.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from barforge.schemas import SERIES, STORE_BAR_COLUMNS
from barforge.session import work_dir
from barforge.sources.landing import ROWS_PER_BATCH, files_per_batch, land_in_order
from barforge.sources.store import read_store
from barforge.sources.tables import read_feed_config, read_messages
from barforge.streaming import live


def _follow(
    spark: SparkSession, messages: DataFrame, root: str, rows_per_file: int = ROWS_PER_BATCH, **kw
) -> None:
    """Land ``messages`` and run the live job in ``root`` until it has used them."""
    files = files_per_batch(rows_per_file)
    if land_in_order(messages, f"{root}/landing", rows_per_file, files):
        live.run_live_bars(
            spark, f"{root}/landing", f"{root}/store", f"{root}/checkpoint", pattern="*.parquet",
            max_files_per_trigger=files, **kw,
        )


def _run(spark: SparkSession, data_dir: str, name: str, **kw) -> str:
    root = work_dir(spark, name)
    _follow(spark, read_messages(spark, data_dir), root, **kw)
    return f"{root}/store"


def stream_restart(spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_BATCH) -> DataFrame:
    """Run the live job on the first half of the messages, stop it, let the rest land and start it
    again from its checkpoint. Returns the bars of both runs."""
    root, messages, cfg = work_dir(spark, "stream-restart"), read_messages(spark, data_dir), read_feed_config(spark, data_dir)
    middle = (messages.approxQuantile("seq", [0.5], 0.01) or [0])[0]
    for half in (F.col("seq") <= middle, F.col("seq") > middle):
        _follow(spark, messages.where(half), root, rows_per_file, feed_config=cfg)
    return read_store(spark, f"{root}/store").select(*STORE_BAR_COLUMNS)


def stream_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed message exactly once, unchanged, read as a stream."""
    root = work_dir(spark, "stream-updates")
    return live.copy_stream(spark, data_dir, f"{root}/out", f"{root}/checkpoint")


def stream_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed 5-minute and hourly bars of configured series, emitted once each."""
    store = _run(spark, data_dir, "stream-bars", feed_config=read_feed_config(spark, data_dir))
    return read_store(spark, store).select(*STORE_BAR_COLUMNS)


def stream_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live updates surviving each series' own zero-delay watermark."""
    return live.read_kept(spark, _run(spark, data_dir, "stream-drop-late", log_updates=True))


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One candle per live minute: the surviving revision with the greatest seq."""
    kept = live.read_kept(spark, _run(spark, data_dir, "stream-upsert", log_updates=True))
    return live.upserted_candles(kept)


def stream_emit_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each emitted bucket with the seq of the update that closed it."""
    return live.read_emitted(spark, _run(spark, data_dir, "stream-emit-closed"))


def stream_evict(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each series still holds in state after the last micro-batch that
    touched it: candles held, oldest held minute and start of its oldest open
    bucket. Held candles never predate the open buckets."""
    held = live.read_held(spark, _run(spark, data_dir, "stream-evict", report_held=True))
    w = Window.partitionBy(*SERIES).orderBy(F.col("batch_id").desc())
    last = held.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return last.select(*SERIES, "held_candles", "oldest_held", "open_from")


def stream_late_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many updates the live job dropped as late per series, and their greatest lag
    behind the newest minute, in seconds."""
    return live.read_late(spark, _run(spark, data_dir, "stream-late-report", report_late=True))
