"""Joining large tables with tables of ids that are usually small."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def sized(ids: DataFrame) -> DataFrame:
    """A narrow table marked for broadcast if it is counted to be small, else unchanged.

    Count a staged table, not one that is costly to compute.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in the staged table ``ids``."""
    return docs.join(sized(ids), "doc_id", "left_anti")


def first_of_each(rows: DataFrame, key: str, count: int, parts: int = 256) -> DataFrame:
    """Up to ``count`` rows of each value of ``key``, chosen by a hash of ``doc_id``.

    Rows are ranked in parts first and only the first of each part once more, so that a very
    common value never gathers in one task.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(parts))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    for keys in ([key, part], [key]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        rows = rows.withColumn("_rank", rank).where(F.col("_rank") <= count).drop("_rank")
    return rows
