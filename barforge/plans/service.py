"""Jobs of the running bar service, from the first start to its watchdog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators.audits import longest_waits
from barforge.plans.store_jobs import stored_bars
from barforge.session import work_dir
from barforge.sources.landing import ROWS_PER_BATCH, files_per_batch, land_in_order
from barforge.sources.store import read_store
from barforge.sources.tables import read_feed_config, read_history, read_messages
from barforge.streaming.live import read_message_stream, run_until_caught_up
from barforge.streaming.service import BarService, read_pings
from barforge.streaming.silence import SilenceAlarm, silences

UPLOAD_LIMIT = 3_900
"""Seconds a market may go without an upload: an hourly bar and five minutes."""


def live_takeover(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, rows_per_file: int = ROWS_PER_BATCH
) -> DataFrame:
    """Start the service on the stored bars, catch up from history and follow the messages.

    The stored tables under ``data_dir`` are read, never written; new bars go to ``store_dir``,
    whose bars count for the cursors too. So a second start adds only what the first one had
    not appended. Returns the bars in ``store_dir``.
    """
    store_dir, folder = store_dir or work_dir(spark, "live-takeover"), work_dir(spark, "live-takeover-run")
    files = files_per_batch(rows_per_file)
    land_in_order(read_messages(spark, data_dir), f"{folder}/landing", rows_per_file, files)
    service = BarService(
        spark, read_feed_config(spark, data_dir), store_dir, f"{folder}/checkpoint",
        stored=stored_bars(spark, data_dir).unionByName(read_store(spark, store_dir)),
        history=read_history(spark, data_dir),
    )
    service.run(f"{folder}/landing", files)
    return read_store(spark, store_dir)


def upload_watchdog(spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_BATCH) -> DataFrame:
    """Run the live service with a monitor per market and judge its uploads.

    Each appended bar pings. Columns: ``market, uploads, first_ping, last_ping, longest_wait``
    and ``status``, which flags a market that uploaded nothing for more than ``UPLOAD_LIMIT``.
    """
    folder = work_dir(spark, "upload-watchdog")
    messages, files = read_messages(spark, data_dir), files_per_batch(rows_per_file)
    land_in_order(messages, f"{folder}/landing", rows_per_file, files)
    service = BarService(
        spark, read_feed_config(spark, data_dir), f"{folder}/store", f"{folder}/checkpoint", pings_dir=f"{folder}/pings"
    )
    service.run(f"{folder}/landing", files)
    monitors = messages.groupBy(F.col("market").alias("tag")).agg(F.min(F.unix_seconds("received_at")).alias("start_at"))
    as_of = messages.agg(F.max(F.unix_seconds("received_at"))).first()[0]
    return longest_waits(monitors, read_pings(spark, f"{folder}/pings"), as_of or 0, UPLOAD_LIMIT).withColumnRenamed("tag", "market")


def stream_silence(spark: SparkSession, data_dir: str, limit: int = 300, rows_per_file: int = ROWS_PER_BATCH) -> DataFrame:
    """Follow the messages and report every series that was quiet for more than ``limit`` seconds."""
    folder = work_dir(spark, "stream-silence")
    files = files_per_batch(rows_per_file)
    landed = land_in_order(read_messages(spark, data_dir), f"{folder}/landing", rows_per_file, files)
    alarm = SilenceAlarm(spark, f"{folder}/alarms", f"{folder}/carried", limit)
    if not landed:
        alarm.take(read_messages(spark, data_dir), 0)
        return silences(spark, f"{folder}/alarms")
    stream = read_message_stream(spark, f"{folder}/landing", "*.parquet", files).writeStream.foreachBatch(alarm.take)
    run_until_caught_up(stream.trigger(availableNow=True).option("checkpointLocation", f"{folder}/checkpoint").start())
    return silences(spark, f"{folder}/alarms")
