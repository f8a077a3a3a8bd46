"""The live job: landed messages in, closed bars out, exactly once.

The message log is read as a file stream with a declared schema; files must be
landed in ``seq`` order. Each message is decoded once. Valid updates of the selected series are shuffled
by series into :mod:`barforge.streaming.state`, which hands rejected messages through to a table of their
own. The closed-bucket candles it releases are aggregated in ``foreachBatch`` with the batch measure expressions and appended
to the bar store replay-safely, so a micro-batch replayed after a failure adds
nothing twice. Progress and state live in the checkpoint folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from barforge import schemas
from barforge.functions.time import interval_seconds, ms_to_seconds
from barforge.operators.bars import DEFAULT_INTERVALS, bars_from_buckets, complete_mask
from barforge.operators.universe import configured_intervals, configured_series
from barforge.operators.updates import latest_revision
from barforge.session import ship_package, work_dir
from barforge.schemas import CANDLE_MEASURES, SERIES, STORE_BAR_COLUMNS, UPDATE_COLUMNS
from barforge.sources import feed
from barforge.sources.store import append_bars, append_batch, read_optional
from barforge.sources.tables import stage
from barforge.streaming.state import OUTPUT_SCHEMA, STATE_SCHEMA, make_series_state_fn

MESSAGE_FILES = "candle_messages*.parquet"

def read_message_stream(
    spark: SparkSession, folder: str, pattern: str = MESSAGE_FILES, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed message log under ``folder`` as a stream (declared schema).

    ``pattern`` names single files or folders of part files.
    """
    reader = spark.readStream.schema(schemas.MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def run_until_caught_up(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def copy_stream(spark: SparkSession, folder: str, out_dir: str, checkpoint_dir: str,
                pattern: str = MESSAGE_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the raw message stream unchanged in a Parquet table (exactly once)."""
    src = read_message_stream(spark, folder, pattern, max_files_per_trigger)
    q = (src.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start(out_dir))
    run_until_caught_up(q)
    return spark.read.schema(schemas.MESSAGES).parquet(out_dir)


def _interval_map(feed_config: DataFrame | None) -> tuple[dict, dict]:
    default = {name: interval_seconds(name) for name in DEFAULT_INTERVALS}
    if feed_config is None:
        return {}, default
    per_market: dict[str, dict[str, int]] = {}
    for r in configured_intervals(feed_config).collect():
        per_market.setdefault(r["market"], {})[r["interval"]] = interval_seconds(r["interval"])
    return per_market, {}


def typed_messages(raw: DataFrame) -> DataFrame:
    """Landed messages decoded once: typed candle fields plus the reject reason.

    Candle messages and rejects keep their row; other events are dropped.
    """
    c = feed.classify_messages(raw)
    keep = c.where(F.col("is_candle") | F.col("reason").isNotNull())
    return keep.select(
        "seq", "market", "symbol", "reason",
        ms_to_seconds(F.col("t")).alias("timestamp"),
        *[F.col(f"n_{m}").alias(m) for m in CANDLE_MEASURES],
    )


def run_live_bars(
    spark: SparkSession,
    folder: str,
    store_dir: str,
    checkpoint_dir: str,
    feed_config: DataFrame | None = None,
    pattern: str = MESSAGE_FILES,
    max_files_per_trigger: int | None = None,
    log_updates: bool = False,
    report_held: bool = False,
    report_late: bool = False,
) -> None:
    """Run the live job until it has consumed every landed file, then stop.

    One stream over the landed log, with micro-batches of at most ``max_files_per_trigger``
    files. Decoded rows with a reason go to ``<store>/_rejects``. Valid updates of the followed
    series go through the per-series state and become bars in the bar store, with the closing
    ``seq`` of each bar in ``_emitted`` and, optionally, surviving updates in ``_kept``, state
    summaries in ``_held`` and counts of late updates in ``_late``.

    With ``feed_config`` only configured series are followed, with the intervals
    configured for their market; without it every series gets ``5m`` and ``1h``.
    """
    ship_package(spark)
    typed = typed_messages(read_message_stream(spark, folder, pattern, max_files_per_trigger))
    symbol = F.when(F.col("reason").isNull(), F.col("symbol")).alias("symbol")
    rows = typed.select(
        "market", symbol, "seq", F.lit(0).cast("long").alias("pos"), "timestamp", *CANDLE_MEASURES, "reason"
    )
    if feed_config is not None:
        followed = configured_series(feed_config).withColumn("followed", F.lit(True))
        rows = rows.join(followed, SERIES, "left").where(F.col("reason").isNotNull() | F.col("followed")).drop("followed")
    per_market, default = _interval_map(feed_config)
    fn = make_series_state_fn(per_market, default, log_updates=log_updates, report_held=report_held,
                              report_late=report_late)
    released = rows.groupBy(*SERIES).applyInPandasWithState(
        fn, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        # A stream plans without adaptive execution. Read back as a table, its rows are spread by their size,
        # so that few bars make few files.
        folder = work_dir(spark, "live-batch")
        batch = stage(spark, batch, f"{folder}/released")
        closed = batch.where(F.col("kind") == "closed")
        bars = bars_from_buckets(closed, [F.max("closed_by_seq").alias("closed_by_seq")])
        bars = stage(spark, bars.where(complete_mask()), f"{folder}/bars")
        append_bars(spark, bars.select(*STORE_BAR_COLUMNS), store_dir, staged=True)
        append_batch(spark, bars.select(*SERIES, "interval", "timestamp", "closed_by_seq"),
                     f"{store_dir}/_emitted", [*SERIES, "interval", "timestamp"], batch_id)
        rejects = batch.where(F.col("kind") == "reject").select(F.lit("live").alias("source"), "seq", "pos", "market", "reason")
        append_batch(spark, rejects, f"{store_dir}/_rejects", ["source", "seq", "pos"], batch_id)
        if log_updates:
            kept = batch.where(F.col("kind") == "kept").select(
                F.lit("live").alias("source"), *SERIES, "seq", "pos", "timestamp", *CANDLE_MEASURES)
            append_batch(spark, kept, f"{store_dir}/_kept", ["seq", "pos"], batch_id)
        if report_held:
            held = batch.where(F.col("kind") == "held").select(
                *SERIES, F.col("seq").alias("held_candles"), F.col("timestamp").alias("oldest_held"),
                F.col("bucket").alias("open_from"))
            append_batch(spark, held, f"{store_dir}/_held", SERIES, batch_id)
        if report_late:
            late = batch.where(F.col("kind") == "late").select(
                *SERIES, F.col("seq").alias("dropped"), F.col("timestamp").alias("max_lag"))
            append_batch(spark, late, f"{store_dir}/_late", SERIES, batch_id)

    bq = (released.writeStream.foreachBatch(sink).option("checkpointLocation", f"{checkpoint_dir}/bars")
          .trigger(availableNow=True).start())
    run_until_caught_up(bq)


def read_emitted(spark: SparkSession, store_dir: str) -> DataFrame:
    schema = "market string, symbol string, interval string, timestamp long, closed_by_seq long"
    return read_optional(spark, f"{store_dir}/_emitted", schema).drop("batch_id")


def read_kept(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_optional(spark, f"{store_dir}/_kept", schemas.UPDATES).select(*UPDATE_COLUMNS)


def read_held(spark: SparkSession, store_dir: str) -> DataFrame:
    schema = "market string, symbol string, batch_id long, held_candles long, oldest_held long, open_from long"
    return read_optional(spark, f"{store_dir}/_held", schema)


def read_late(spark: SparkSession, store_dir: str) -> DataFrame:
    """Updates dropped as late per series: ``market, symbol, dropped, max_lag``."""
    schema = "market string, symbol string, batch_id long, dropped long, max_lag long"
    late = read_optional(spark, f"{store_dir}/_late", schema)
    return late.groupBy(*SERIES).agg(F.sum("dropped").alias("dropped"), F.max("max_lag").alias("max_lag"))


def upserted_candles(kept: DataFrame) -> DataFrame:
    """Final candles of the surviving live updates (greatest ``seq`` per minute)."""
    return latest_revision(kept).select(*SERIES, "timestamp", "seq", *CANDLE_MEASURES)
