"""Letting a set of queries meet every block of an index, in tasks of bounded size.

An index holds one row per block. Queries are packed into rows of bounded size too, so what
meets is a few large rows, and each meeting is a task's work on its own.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUERY_ROWS = 2048


def place(parts: int):
    """The part that a row's ``vec_id`` puts it into."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")


def meetings(index: DataFrame, queries: DataFrame, rows: int = QUERY_ROWS) -> DataFrame:
    """Every row of the staged ``index`` beside every group of about ``rows`` queries of its width.

    ``index`` holds ``width`` and ``block``, counted from 0; ``queries`` hold ``vec_id`` and
    ``width``. Their columns come as an array of structs, ``queries``.
    """
    groups, blocks = queries.count() // rows + 1, index.agg(F.max("block")).first()[0] or 0
    packed = queries.withColumn("group", place(groups)).groupBy("width", "group").agg(
        F.collect_list(F.struct(*queries.columns)).alias("queries")
    )
    packed = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks))))
    every = index.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    return every.join(packed, ["width", "group", "block"]).select("queries", *index.columns)
