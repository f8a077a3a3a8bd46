"""Returns of stored bars and how they move together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.schemas import SERIES

HOUR = 3600


def hourly_returns(bars: DataFrame) -> DataFrame:
    """``market, symbol, timestamp, ret``: the log return from the bar exactly one hour earlier.

    Both closes must be finite and above 0. Copies of a bar count once.
    """
    close = bars.where((F.col("cl") > 0) & (F.col("cl") < float("inf"))).select(*SERIES, "timestamp", "cl")
    close = close.dropDuplicates([*SERIES, "timestamp"])
    earlier = close.select(*SERIES, (F.col("timestamp") + HOUR).alias("timestamp"), F.col("cl").alias("before"))
    return close.join(earlier, [*SERIES, "timestamp"]).select(*SERIES, "timestamp", F.log(F.col("cl") / F.col("before")).alias("ret"))


def return_correlations(returns: DataFrame, least_hours: int = 3) -> DataFrame:
    """Pearson correlation of every pair of symbols of a market over the hours they share.

    ``returns`` is read twice: pass a staged table. Pairs meet hour by hour and are summed up
    where they meet, so only one row per pair and task moves on. Columns: ``market, symbol_a,
    symbol_b, hours, corr``, which is NULL if one side never changes.
    """
    a = returns.select("market", "timestamp", F.col("symbol").alias("symbol_a"), F.col("ret").alias("x"))
    b = returns.select("market", "timestamp", F.col("symbol").alias("symbol_b"), F.col("ret").alias("y"))
    pairs = a.join(b, ["market", "timestamp"]).where("symbol_a < symbol_b").groupBy("market", "symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("hours"),
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("r"),
        (F.min("x") < F.max("x")).alias("x_moves"), (F.min("y") < F.max("y")).alias("y_moves"),
    )
    corr = F.when(F.col("x_moves") & F.col("y_moves"), F.col("r"))
    return pairs.where(F.col("hours") >= least_hours).select("market", "symbol_a", "symbol_b", "hours", corr.alias("corr"))
