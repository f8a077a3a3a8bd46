"""The symbol dimension built from the feed configuration.

``feed_config`` holds one row per market with a comma-separated list of base
assets as an operator typed it. Items are trimmed and empty items dropped, so
stray spaces and trailing commas add nothing. Symbols then match exactly: case
and inner spaces matter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.time import interval_seconds_col
from barforge.schemas import SERIES


def _items(col: str):
    """Comma-separated items of ``col``, white space trimmed, one row each."""
    items = F.transform(F.split(F.col(col), ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.explode(items)


def symbol_universe(feed_config: DataFrame) -> DataFrame:
    """One row per distinct (market, asset): ``market, asset, symbol, channel``."""
    assets = feed_config.select("market", "quote", _items("assets").alias("asset"))
    assets = assets.where(F.col("asset") != "").dropDuplicates(["market", "asset"])
    symbol = F.concat(F.col("asset"), F.col("quote"))
    return assets.select(
        "market", "asset", symbol.alias("symbol"),
        F.concat(F.lower(symbol), F.lit("@kline_1m")).alias("channel"),
    )


def configured_series(feed_config: DataFrame) -> DataFrame:
    """Distinct configured ``(market, symbol)`` pairs."""
    return symbol_universe(feed_config).select(*SERIES).distinct()


def configured_intervals(feed_config: DataFrame) -> DataFrame:
    """Distinct ``(market, interval, interval_sec)`` configured per market."""
    items = feed_config.select("market", _items("intervals").alias("interval"))
    items = items.where(F.col("interval") != "").distinct()
    return items.withColumn("interval_sec", interval_seconds_col(F.col("interval")))


def select_symbols(rows: DataFrame, feed_config: DataFrame) -> DataFrame:
    """Rows whose ``(market, symbol)`` is configured (a semi-join).

    The configured side is a dimension (one row per configured pair), so the join
    is planned as a broadcast at run time when it is small enough.
    """
    return rows.join(configured_series(feed_config), SERIES, "left_semi").select(*rows.columns)
