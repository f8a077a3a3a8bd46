"""Candles derived from the shared analytics tables.

These jobs exercise the bar pipeline on tables that are not a market feed:

* ``events``: each event type is a symbol and each source *hour* becomes one
  minute, so that minutes hold enough events to give non-flat candles.
* ``lineitem``: each supplier is a symbol and each ship day one minute; it is
  the volume benchmark (about a thousand series).

Candles are built with one grouped aggregate whose first and last prices are
picked by an explicit ordering key, so the result does not depend on scan order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.time import epoch_seconds, floor_div
from barforge.operators.bars import closed_bars, drop_null_bars, resample, resample_multi
from barforge.schemas import BAR_MEASURES, CANDLE_MEASURES, SERIES
from barforge.sources.tables import read_table

EVENTS_ORIGIN = 1704067200
"""2024-01-01 00:00:00 UTC: the first minute of the events-derived series."""


def trade_candles(trades: DataFrame) -> DataFrame:
    """Candles from trade-like rows ``(market, symbol, timestamp, order, price,
    quantity, is_buy)``, where ``order`` is a struct giving the trade order.

    op/cl are the first/last price by ``order``; hi/lo the extremes; volume and
    amount sum quantity and price x quantity; trades counts rows; the buy sums
    cover rows with ``is_buy``, 0 when there are none.
    """
    qty = F.col("quantity")
    px = F.col("price")
    buy = F.col("is_buy")
    return trades.groupBy(*SERIES, "timestamp").agg(
        F.min_by(px, F.col("order")).alias("op"),
        F.max(px).alias("hi"),
        F.min(px).alias("lo"),
        F.max_by(px, F.col("order")).alias("cl"),
        F.sum(qty).alias("volume"),
        F.sum(px * qty).alias("amount"),
        F.count(F.lit(1)).cast("double").alias("trades"),
        F.coalesce(F.sum(F.when(buy, qty)), F.lit(0.0)).alias("buy_volume"),
        F.coalesce(F.sum(F.when(buy, px * qty)), F.lit(0.0)).alias("buy_amount"),
    ).select(*SERIES, "timestamp", *[F.col(m).cast("double").alias(m) for m in CANDLE_MEASURES])


def newest_trade_minutes(trades: DataFrame) -> DataFrame:
    """Newest minute per series; every trade row makes a candle, so this is the
    newest candle, read with a pruned scan instead of the candle aggregate."""
    return trades.groupBy(*SERIES).agg(F.max("timestamp").alias("newest_minute"))


def events_trades(events: DataFrame) -> DataFrame:
    """Trade rows from ``events``: one source hour per minute, price on a 0.25 grid."""
    ev = events.where(
        F.col("ts").isNotNull() & F.col("event_type").isNotNull()
        & F.col("user_id").isNotNull() & F.col("value").isNotNull()
    )
    seconds = epoch_seconds(ev, "ts")
    hour_index = floor_div(seconds - F.lit(EVENTS_ORIGIN), 3600)
    trades = ev.select(
        F.lit("perp").alias("market"),
        F.concat(F.upper("event_type"), F.lit("USDT")).alias("symbol"),
        (F.lit(EVENTS_ORIGIN) + F.lit(60) * hour_index).alias("timestamp"),
        F.struct("event_id", "ts", "user_id", "value").alias("order"),
        (F.lit(100.0) + F.floor(F.col("value") * 4) / 4).alias("price"),
        (F.lit(1) + F.pmod(F.col("user_id"), F.lit(10))).cast("double").alias("quantity"),
        (F.pmod(F.col("event_id"), F.lit(2)) == 0).alias("is_buy"),
    )
    return trades


def events_candles(events: DataFrame) -> DataFrame:
    """Candles from ``events``: one source hour per minute, price on a 0.25 grid."""
    return trade_candles(events_trades(events))


def lineitem_trades(lineitem: DataFrame) -> DataFrame:
    """Trade rows from ``lineitem``: supplier as symbol, ship day as minute."""
    li = lineitem.where(
        F.col("l_suppkey").isNotNull() & F.col("l_shipdate").isNotNull()
        & F.col("l_extendedprice").isNotNull() & F.col("l_quantity").isNotNull()
    )
    days = floor_div(epoch_seconds(li, "l_shipdate"), 86400)
    price = F.col("l_extendedprice").cast("double")
    qty = F.col("l_quantity").cast("double")
    trades = li.select(
        F.lit("perp").alias("market"),
        F.col("l_suppkey").cast("string").alias("symbol"),
        (F.lit(60) * days).alias("timestamp"),
        F.struct("l_orderkey", "l_linenumber", "l_partkey", price.alias("p"), qty.alias("q")).alias("order"),
        price.alias("price"),
        qty.alias("quantity"),
        F.lit(False).alias("is_buy"),
    )
    return trades


def lineitem_candles(lineitem: DataFrame) -> DataFrame:
    """Candles from ``lineitem``: supplier as symbol, ship day as minute."""
    return trade_candles(lineitem_trades(lineitem))


def events_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed, complete hourly bars per event type, from the ``events`` table."""
    trades = events_trades(read_table(spark, data_dir, "events"))
    bars = closed_bars(resample(trade_candles(trades), ["1h"]), newest_trade_minutes(trades))
    return drop_null_bars(bars).select(*SERIES, "timestamp", *BAR_MEASURES)


def lineitem_candle_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed, complete 5-minute and hourly bars per supplier, from ``lineitem``."""
    trades = lineitem_trades(read_table(spark, data_dir, "lineitem"))
    return resample_multi(trade_candles(trades), newest=newest_trade_minutes(trades))
