"""Connected components of a link table, by alternating star contractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.session import work_dir
from barforge.sources.tables import stage


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Link each node's neighbours to the least node among it and them.

    The small star takes only neighbours below the node, and the node itself; the large
    star only those above it.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.where("b < a") if small else both
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = (near if small else near.where("b > a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if small:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in the links ``a, b``; the component is its least node.

    Each round writes its links to the shared work folder, so lineage stays short. Rounds
    grow with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    links = stage(spark, links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    mark, step = None, 0
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        mark, step = now, step + 1
        links = stage(spark, _star(_star(links, small=False), small=True), f"{folder}/{step}")
