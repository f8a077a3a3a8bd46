"""An alarm for series that go quiet while the rest of the feed goes on.

The clock is the landing time of the messages, whatever they hold, so any message can show
that a series has been quiet for too long; nothing has to arrive for that series itself. Each
series' last sign of life is handed on between micro-batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators.audits import with_previous
from barforge.schemas import SERIES
from barforge.session import work_dir
from barforge.sources import feed
from barforge.sources.store import append_batch
from barforge.sources.tables import stage
from barforge.streaming.carried import Carried

MICROS = 1_000_000
DAY = 86_400 * MICROS
ALARMS = "market string, symbol string, since long, until long, raised long"


class SilenceAlarm:
    """Writes an alarm to ``alarms_dir`` once a series has been quiet for over ``limit`` seconds,
    and the end of the silence once the series speaks again. All times are in microseconds."""

    def __init__(self, spark: SparkSession, alarms_dir: str, checkpoint_dir: str, limit: int = 300):
        self.spark, self.alarms_dir, self.limit = spark, alarms_dir, limit * MICROS
        self.spoken = Carried(spark, f"{checkpoint_dir}/spoken", "market string, symbol string, at long")
        self.clock = Carried(spark, f"{checkpoint_dir}/clock", "at long")

    def take(self, messages: DataFrame, batch_id: int) -> None:
        """Use one micro-batch of landed messages."""
        spark, folder = self.spark, work_dir(self.spark, "silence-alarm")
        before = self.clock.before(batch_id).agg(F.max("at")).first()[0]
        now = messages.agg(F.max(F.unix_micros("received_at"))).first()[0]
        now = max(x for x in (before, now, 0) if x is not None)
        valid = feed.typed_log(messages, None, dated=True).where(F.col("reason").isNull())
        signs = valid.select(*SERIES, F.unix_micros("landed_at").alias("at")).unionByName(self.spoken.before(batch_id))
        signs = stage(spark, signs.distinct(), f"{folder}/signs")
        ended = with_previous(signs, SERIES, "at", DAY).where(F.col("at") - F.col("prev_ts") > self.limit)
        ended = ended.select(*SERIES, F.col("prev_ts").alias("since"), F.col("at").alias("until"))
        last = stage(spark, signs.groupBy(*SERIES).agg(F.max("at").alias("at")), f"{folder}/last")
        quiet = last.where((F.lit(now) - F.col("at") > self.limit) & ~(F.lit(before or 0) - F.col("at") > self.limit))
        quiet = quiet.select(*SERIES, F.col("at").alias("since"), F.lit(None).cast("long").alias("until"))
        found = stage(spark, ended.unionByName(quiet).withColumn("raised", F.lit(now)), f"{folder}/found")
        append_batch(spark, found, self.alarms_dir, [*SERIES, "since"], batch_id)
        self.spoken.save(last, batch_id)
        self.clock.save(spark.createDataFrame([(now,)], "at long"), batch_id)


def silences(spark: SparkSession, alarms_dir: str) -> DataFrame:
    """Each silence once: ``market, symbol, quiet_since`` and ``resumed_at``, NULL if it lasts."""
    alarms = spark.read.schema(ALARMS).parquet(alarms_dir)
    ends = alarms.groupBy(*SERIES, "since").agg(F.max("until").alias("until"))
    return ends.select(*SERIES, F.timestamp_micros("since").alias("quiet_since"), F.timestamp_micros("until").alias("resumed_at"))
