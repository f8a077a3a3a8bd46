"""Outages of a whole market's live feed, told apart from gaps of single series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.time import time_bucket
from barforge.operators.audits import DAY, with_previous
from barforge.schemas import SERIES

MINUTE = 60
FOUND = ["kind", *SERIES, "first_ts", "last_ts"]


def sessions(minutes: DataFrame) -> DataFrame:
    """Number the unbroken stretches of a market's live minutes: ``market, timestamp, session``.

    There is one row per minute and market, whatever the number of series, so a market's
    minutes are numbered in one window.
    """
    in_order = Window.partitionBy("market").orderBy("timestamp")
    market = minutes.select("market", "timestamp").distinct()
    starts = F.coalesce(F.col("timestamp") - F.lag("timestamp").over(in_order) > MINUTE, F.lit(False))
    return market.withColumn("starts", starts.cast("long")).select(
        "market", "timestamp", F.sum("starts").over(in_order).alias("session")
    )


def feed_outages(minutes: DataFrame, refetched: DataFrame) -> DataFrame:
    """Runs of minutes without live updates.

    Both tables hold distinct ``market, symbol, timestamp``, staged: the minutes with live and
    with history updates. An *outage* is a run in which no series of the market has a minute;
    a *gap* is one that only its series lacks, and ends where an outage begins. Columns:
    ``kind, market, symbol`` (empty for an outage), ``first_ts, last_ts, missing, refetched``.
    """
    numbered = sessions(minutes)
    spans = numbered.groupBy("market", "session").agg(F.min("timestamp").alias("begin"), F.max("timestamp").alias("end"))
    after = Window.partitionBy("market").orderBy("session")
    outages = spans.withColumn("next", F.lead("begin").over(after)).where("next IS NOT NULL").select(
        F.lit("outage").alias("kind"), "market", F.lit("").alias("symbol"),
        (F.col("end") + MINUTE).alias("first_ts"), (F.col("next") - MINUTE).alias("last_ts"),
    )
    holes = with_previous(minutes, SERIES).where(F.col("timestamp") - F.col("prev_ts") > MINUTE)
    at = lambda column, name: numbered.select("market", F.col("timestamp").alias(column), F.col("session").alias(name))
    holes = holes.join(at("prev_ts", "from"), ["market", "prev_ts"]).join(at("timestamp", "to"), ["market", "timestamp"])
    pieces = holes.withColumn("session", F.explode(F.sequence("from", "to"))).join(spans, ["market", "session"])
    gaps = pieces.select(
        F.lit("gap").alias("kind"), *SERIES, F.greatest("begin", F.col("prev_ts") + MINUTE).alias("first_ts"),
        F.least("end", F.col("timestamp") - MINUTE).alias("last_ts"),
    ).where(F.col("first_ts") <= F.col("last_ts"))
    return _with_refetched(outages.unionByName(gaps), refetched)


def _with_refetched(found: DataFrame, refetched: DataFrame) -> DataFrame:
    """Add the length of each run and how many of its minutes were refetched, matched day by day."""
    anywhere = refetched.select("market", F.lit("").alias("symbol"), "timestamp").distinct()
    known = refetched.select(*SERIES, "timestamp").unionByName(anywhere)
    known = known.withColumn("day", time_bucket(F.col("timestamp"), DAY))
    first, last = time_bucket(F.col("first_ts"), DAY), time_bucket(F.col("last_ts"), DAY)
    daily = found.withColumn("day", F.explode(F.sequence(first, last, F.lit(DAY))))
    inside = daily.join(known, [*SERIES, "day"]).where(F.col("timestamp").between(F.col("first_ts"), F.col("last_ts")))
    counts = inside.groupBy(*FOUND).agg(F.count(F.lit(1)).alias("refetched"))
    missing = ((F.col("last_ts") - F.col("first_ts")) / MINUTE + 1).cast("long")
    return found.join(counts, FOUND, "left").select(
        *FOUND, missing.alias("missing"), F.coalesce("refetched", F.lit(0)).cast("long").alias("refetched")
    )
