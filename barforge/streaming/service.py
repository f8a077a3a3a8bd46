"""The bar service: starts on an existing store, catches up and then follows the message stream.

History fetches and live messages share one delivery clock, ``seq``. Every micro-batch takes
the messages that landed since the last one and the history fetched up to the newest of them,
so the first one also catches up on all history from before the live feed. It settles these
updates together with the candles of the buckets still open, appends the bars that closed, and
hands the open candles on. This is the batch settling itself, so no series has to fit in one
task, and no Python runs on executors.

A service that starts without a checkpoint takes its cursors from the store it appends to: bars
up to a series' cursor are never written again, and the logs are followed from their beginning.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barforge import schemas
from barforge.functions.time import interval_seconds_col, time_bucket
from barforge.operators import bars, cursors, updates
from barforge.operators.universe import configured_intervals, select_symbols
from barforge.schemas import CANDLE_MEASURES, SERIES, STORE_BAR_COLUMNS
from barforge.session import work_dir
from barforge.sources import feed
from barforge.sources.store import append_bars, append_batch
from barforge.sources.tables import stage
from barforge.streaming.carried import Carried
from barforge.streaming.live import read_message_stream, run_until_caught_up

CANDLE = ", ".join(["market string, symbol string, timestamp long, seq long, pos long", *[f"{m} double" for m in CANDLE_MEASURES]])


class OutOfOrder(ValueError):
    """A message landed after messages with a greater ``seq``."""


@dataclass
class BarService:
    """State and targets of one service.

    ``stored`` holds the bars that exist already, in ``store_dir`` or elsewhere; None starts
    from nothing. ``history`` is the landed history log, if the service is to use one. With
    ``pings_dir``, every appended bar pings the monitor named like its market.
    """

    spark: SparkSession
    feed_config: DataFrame
    store_dir: str
    checkpoint_dir: str
    stored: DataFrame | None = None
    history: DataFrame | None = None
    pings_dir: str | None = None
    cursors: DataFrame | None = field(init=False, default=None)

    def __post_init__(self) -> None:
        self.folder = work_dir(self.spark, "bar-service")
        self.candles = Carried(self.spark, f"{self.checkpoint_dir}/open-candles", CANDLE)
        self.position = Carried(self.spark, f"{self.checkpoint_dir}/position", "upto long")
        self.intervals = configured_intervals(self.feed_config)
        if self.stored is not None:
            held = cursors.default_cursors(self.stored, self.feed_config)
            self.cursors = stage(self.spark, held, f"{self.folder}/cursors")

    def follow(self, landing: str, every: str | None = None, files: int = 1) -> StreamingQuery:
        """Follow the message files in ``landing``, ``files`` of them a micro-batch.

        With ``every`` (such as ``30 seconds``) the query keeps running and looks for new
        files at that interval; without it, the query ends when it has caught up.
        """
        stream = read_message_stream(self.spark, landing, "*.parquet", files)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(self.take).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.checkpoint_dir}/stream").start()

    def run(self, landing: str, files: int = 1) -> None:
        """Follow ``landing`` until all messages and all landed history are used."""
        query = self.follow(landing, files=files)
        run_until_caught_up(query)
        self.finish(0 if query.lastProgress is None else query.lastProgress["batchId"] + 1)

    def finish(self, batch_id: int) -> None:
        """Use the history that was fetched after the last message."""
        if self.history is not None:
            self._settle(None, batch_id, last=True)

    def take(self, messages: DataFrame, batch_id: int) -> None:
        """Use one micro-batch of landed messages."""
        self._settle(messages, batch_id)

    def _new_updates(self, messages: DataFrame | None, batch_id: int, last: bool) -> tuple[DataFrame, int | None]:
        """The typed log of a micro-batch and the ``seq`` up to which both logs are used then."""
        folder = work_dir(self.spark, "bar-service-log")
        upto = self.position.before(batch_id).agg(F.max("upto")).first()[0]
        newest, typed = upto, None
        if messages is not None:
            typed = stage(self.spark, feed.typed_log(messages, None, dated=True), f"{folder}/live")
            first, end = typed.agg(F.min("seq"), F.max("seq")).first()
            if first is not None and upto is not None and first <= upto:
                raise OutOfOrder(f"message {first} landed after message {upto}")
            newest = upto if end is None else end
        if self.history is not None and (last or newest is not None):
            fetched = self.history if upto is None else self.history.where(F.col("seq") > upto)
            fetched = fetched if last else fetched.where(F.col("seq") <= newest)
            fetched = stage(self.spark, feed.typed_log(None, fetched, dated=True), f"{folder}/history")
            typed = fetched if typed is None else typed.unionByName(fetched)
        return typed, newest

    def _settle(self, messages: DataFrame | None, batch_id: int, last: bool = False) -> None:
        spark, folder = self.spark, work_dir(self.spark, "bar-service-step")
        typed, upto = self._new_updates(messages, batch_id, last)
        append_batch(spark, feed.rejects_of(typed), f"{self.store_dir}/_rejects", ["source", "seq", "pos"], batch_id)
        held = self.candles.before(batch_id)
        new = select_symbols(typed.where(F.col("reason").isNull()), self.feed_config)
        log = new.select(*held.columns, "landed_at").unionByName(held.withColumn("landed_at", F.lit(None).cast("timestamp")))
        # Marked once, the log tells the late updates as well as those that closed a bar.
        log = stage(spark, updates.with_prior_newest(log, updates.block_width(typed, held)), f"{folder}/log")
        candles = stage(spark, updates.latest_revision(updates.in_time(log)), f"{folder}/candles")
        newest = bars.newest_minutes(log)
        before = held.groupBy(*SERIES).agg(F.max("timestamp").alias("before"))
        closed = bars.resample_per_market(candles, self.intervals, newest).join(before, SERIES, "left")
        end = F.col("timestamp") + interval_seconds_col(F.col("interval"))
        closed = closed.where(F.col("before").isNull() | (end > F.col("before")))
        if self.cursors is not None:
            closed = cursors.after_cursor(closed, self.cursors)
        closed = stage(spark, closed.select(*STORE_BAR_COLUMNS).where("timestamp > 0"), f"{folder}/bars")
        append_bars(spark, closed, self.store_dir, staged=True)
        if self.pings_dir:
            self._ping(closed, log, batch_id)
        if not last:
            longest = self.intervals.agg(F.max("interval_sec")).first()[0] or 60
            still_open = F.col("timestamp") >= time_bucket(F.col("newest_minute"), longest)
            self.candles.save(candles.join(newest, SERIES).where(still_open), batch_id)
            self.position.save(spark.createDataFrame([(upto,)], "upto long"), batch_id)

    def _ping(self, closed: DataFrame, log: DataFrame, batch_id: int) -> None:
        """A ping for each appended bar, at the time at which the message that closed it landed."""
        closing = updates.closings(log, self.intervals).select("market", "interval", "symbol", "timestamp", "landed_at")
        pings = closed.join(closing, ["market", "interval", "symbol", "timestamp"]).select(
            F.col("market").alias("tag"), F.unix_seconds("landed_at").alias("ping_at"), "interval", "symbol", "timestamp"
        )
        append_batch(self.spark, pings, self.pings_dir, ["tag", "interval", "symbol", "timestamp"], batch_id)


def read_pings(spark: SparkSession, pings_dir: str) -> DataFrame:
    """The pings that services wrote, in the form of the ``pings`` table."""
    return spark.read.schema(schemas.PINGS).parquet(pings_dir)
