"""Five-minute states from which bars of any longer interval can be built exactly.

A bar can't be made from shorter bars: means would weigh slots instead of minutes, and close
changes would restart. A *state* keeps what is needed instead: sums with their counts, the
spread around the mean, the first and the last candle. States of a bucket merge into the bar
that its candles would give, across missing minutes and slots too.

States expect candles without NULL measures, as settling gives them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.time import time_bucket
from barforge.operators.bars import SLOT_SECONDS, minute_features
from barforge.schemas import BAR_MEASURES, SERIES

SUMS = ["volume", "amount", "trades", "buy_volume", "buy_amount"]
MEANS = {"hi_twap": "hi", "lo_twap": "lo", "hi_op_max": "hi_op", "lo_op_min": "lo_op",
         "ln_hi_lo_mean": "ln_hi_lo", "ln_hi_lo_sqr_mean": "ln_hi_lo_sqr"}
"""Measure -> per-minute value that it is the mean of."""


def slot_states(candles: DataFrame) -> DataFrame:
    """One state per series and five-minute slot with candles; ``timestamp`` is the slot's start.

    ``d_*`` describe the close changes inside the slot, from its second candle on.
    """
    slot = time_bucket(F.col("timestamp"), SLOT_SECONDS)
    rows = minute_features(candles).withColumn("slot", slot)
    inside = Window.partitionBy(*SERIES, "slot").orderBy("timestamp")
    rows = rows.withColumn("change", F.col("cl") - F.lag("cl").over(inside))
    spread = lambda name: F.coalesce(F.var_pop(name) * F.count(name), F.lit(0.0))
    return rows.groupBy(*SERIES, F.col("slot").alias("timestamp")).agg(
        F.count(F.lit(1)).alias("n"), F.min_by("op", "timestamp").alias("op"), F.min_by("cl", "timestamp").alias("first_cl"),
        F.max_by("cl", "timestamp").alias("cl"), F.max("hi").alias("hi"), F.min("lo").alias("lo"),
        *[F.sum(m).alias(m) for m in SUMS],
        F.avg("cl").alias("cl_mean"), spread("cl").alias("cl_spread"),
        F.count("change").alias("d_n"), F.coalesce(F.avg("change"), F.lit(0.0)).alias("d_mean"), spread("change").alias("d_spread"),
        *[F.sum(name).alias(f"{name}_sum") for name in MEANS.values()], F.count("ln_hi_lo").alias("ln_n"),
    )


def merge_states(states: DataFrame, seconds: int) -> DataFrame:
    """Bars of ``seconds`` (a multiple of 300) from :func:`slot_states`: series, bucket start
    as ``timestamp`` and the nineteen measures. Every bucket with a candle gives a bar."""
    if seconds <= 0 or seconds % SLOT_SECONDS:
        raise ValueError(f"{seconds} s is not a multiple of {SLOT_SECONDS} s")
    keys = [*SERIES, "bucket"]
    rows = states.withColumn("bucket", time_bucket(F.col("timestamp"), seconds))
    before = F.lag("cl").over(Window.partitionBy(*keys).orderBy("timestamp"))
    rows = rows.withColumn("d_first", F.col("first_cl") - F.coalesce(before, F.col("op")))
    whole, total = Window.partitionBy(*keys), F.col("d_n") * F.col("d_mean") + F.col("d_first")
    minutes = F.sum("n").over(whole)
    rows = rows.withColumn("mean", F.sum(F.col("n") * F.col("cl_mean")).over(whole) / minutes)
    rows = rows.withColumn("d_all", F.sum(total).over(whole) / minutes)
    square = lambda c: c * c
    spread = F.sum(F.col("cl_spread") + F.col("n") * square(F.col("cl_mean") - F.col("mean")))
    d_spread = F.sum(
        F.col("d_spread") + F.col("d_n") * square(F.col("d_mean") - F.col("d_all")) + square(F.col("d_first") - F.col("d_all"))
    )
    n = F.sum("n")
    deviation = lambda squares: F.when(n > 1, F.sqrt(squares / (n - 1))).otherwise(0.0)
    count = lambda name: F.sum("ln_n") if name.startswith("ln_") else n
    measures = {
        "op": F.min_by("op", "timestamp"), "hi": F.max("hi"), "lo": F.min("lo"), "cl": F.max_by("cl", "timestamp"),
        **{m: F.sum(m) for m in SUMS}, "twap": F.max("mean"),
        "twap_5m": F.avg("cl") if seconds > SLOT_SECONDS else F.lit(None).cast("double"),
        "cl_std": deviation(spread), "cl_diff_std": deviation(d_spread),
        **{m: F.try_divide(F.sum(f"{name}_sum"), count(name)) for m, name in MEANS.items()},
    }
    bars = rows.groupBy(*keys).agg(*[measures[m].alias(m) for m in BAR_MEASURES])
    return bars.select(*SERIES, F.col("bucket").cast("long").alias("timestamp"), *BAR_MEASURES)
