"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

The positives of an anchor are its highest-scoring rows of the same label. A hard negative of
a positive has another label and a score of at least a given share of the positive's, but no
more than it. Scores are inner products of vectors of whole numbers, so they are exact.

Vectors are dealt into blocks of bounded size, and each block gets an inverted multi-index
(:mod:`barforge.llm.multi_index`) that is built once and stored. Groups of anchors then visit
every block twice: for positives, and for the negatives in the windows that these set. A visit
ends as soon as its windows are certified, which makes the result exact. How soon depends on
the data: vectors without any clusters have loose bounds, so most cells are visited.

Defined results: rows with a null id, label, vector or component take no part, nor do vectors
whose squared length is beyond 2**62, as their scores may not fit a long; ties go to the
smaller ``vec_id``; of rows that repeat a ``vec_id`` one counts; vectors of another length
than the anchor's are neither positives nor negatives; a positive with a negative score has
no negatives.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as Over
from pyspark.sql import functions as F

from barforge.llm.batches import prepare, release_memory
from barforge.llm.meetings import meetings, place
from barforge.llm.multi_index import MultiIndex, Window, search
from barforge.session import work_dir
from barforge.sources.tables import read_table, stage

BLOCK_ROWS = 8192
ANCHOR_ROWS = 2048
LEAST_PERCENT = 80

INDEX = (
    "width int, block int, ids array<long>, labels array<long>, vectors array<long>, starts array<long>, "
    "left array<double>, right array<double>, left_radii array<double>, right_radii array<double>"
)

LISTS = ["ids", "labels", "vectors", "starts", "left", "right", "left_radii", "right_radii"]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector, width`` of the rows that can take part."""
    length = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x.cast("double"))
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (length < 2.0**62))
    return rows.withColumn("width", F.size("vector"))


def _matrix(values: pa.Scalar, rows: int) -> np.ndarray:
    return values.values.to_numpy().reshape(rows, -1) if len(values.values) else np.zeros((rows, 0), np.int64)


def build_index(rows: DataFrame) -> DataFrame:
    """One multi-index per block of :func:`usable` rows, as lists."""
    blocks = rows.count() // BLOCK_ROWS + 1

    def build(table: pa.Table) -> pa.Table:
        _, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
        table = table.take(first)
        flat = table["vector"].combine_chunks().flatten().to_numpy()
        values = flat.reshape(table.num_rows, -1) if len(flat) else np.zeros((table.num_rows, 0), np.int64)
        index = MultiIndex.build(table["vec_id"].to_numpy(), table["label"].to_numpy(), values)
        lists = [index.ids, index.labels, index.values.ravel(), index.starts, *(c.ravel() for c in index.centres), *index.radii]
        head = {name: pa.array([table[name][0].as_py()], pa.int32()) for name in ("width", "block")}
        return pa.table(head | {name: pa.array([values]) for name, values in zip(LISTS, lists)})

    return rows.withColumn("block", place(blocks)).groupBy("width", "block").applyInArrow(build, INDEX)


def _read_index(row: dict[str, pa.Scalar]) -> MultiIndex:
    numbers = {name: row[name].values.to_numpy() for name in LISTS}
    centres = tuple(
        numbers[side].reshape(len(numbers[f"{side}_radii"]), -1) if len(numbers[side]) else np.zeros((len(numbers[f"{side}_radii"]), 0))
        for side in ("left", "right")
    )
    return MultiIndex(
        numbers["ids"], numbers["labels"], _matrix(row["vectors"], len(numbers["ids"])), numbers["starts"],
        centres, (numbers["left_radii"], numbers["right_radii"]),
    )


def visit(index: DataFrame, anchors: DataFrame, windows_of: Callable, count: int) -> DataFrame:
    """Let every anchor search every block of its width.

    ``anchors`` holds ``vec_id, label, vector, width`` and ``limits``, an array of scores.
    ``windows_of`` gives an anchor's windows per limit and the eligible rows of an index.
    Columns: ``anchor_id, limit, vec_id, score``, up to ``count`` rows a block and limit.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch[name][at] for name in batch.schema.names}
                block, out = _read_index(row), []
                for anchor in row["queries"]:
                    vec_id, label = anchor["vec_id"].as_py(), anchor["label"].as_py()
                    query = anchor["vector"].values.to_numpy()
                    limits, windows, eligible = windows_of(block, vec_id, label, anchor["limits"].as_py())
                    search(block, query, windows, eligible)
                    out += [(vec_id, limit, *pair) for limit, w in zip(limits, windows) for pair in zip(w.ids, w.scores)]
                columns = list(zip(*out)) or [[]] * 4
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "limit", "vec_id", "score"])
        release_memory()

    found = meetings(index, anchors, ANCHOR_ROWS).mapInArrow(run, "anchor_id long, limit long, vec_id long, score long")
    first = Over.partitionBy("anchor_id", "limit").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: int = LEAST_PERCENT) -> DataFrame:
    """Hard negatives for the first ``positives`` positives of each anchor.

    Both tables hold ``vec_id, label, vector``, the vectors being arrays of whole numbers;
    ``least`` is the smallest share of the positive's score, in percent. Columns:
    ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score, negative_score``.
    """
    spark = vectors.sparkSession
    prepare(spark)
    folder = work_dir(spark, "hard-negatives")
    index = stage(spark, build_index(usable(vectors)), f"{folder}/index")
    anchors = stage(spark, usable(anchors).dropDuplicates(["vec_id"]), f"{folder}/anchors")

    def nearest(block, vec_id, label, _):
        return [0], [Window(positives)], (block.labels == label) & (block.ids != vec_id)

    def below(block, vec_id, label, limits):
        windows = [Window(negatives, -(-least * limit // 100), limit) for limit in limits]
        return limits, windows, block.labels != label

    none = F.array().cast("array<long>")
    found = stage(spark, visit(index, anchors.withColumn("limits", none), nearest, positives), f"{folder}/positives")
    limits = found.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("limits"))
    hard = visit(index, anchors.join(limits, "vec_id"), below, negatives).select(
        "anchor_id", F.col("limit").alias("positive_score"), "rank",
        F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"),
    )
    chosen = found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return chosen.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def mine_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, on components in 256ths.

    A seventh of the rows first moves on to the next of the ten labels, so that neighbours of
    the same kind carry different labels too.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = read_table(spark, data_dir, "embeddings").where(F.forall("embedding", finite))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    rows = rows.select("vec_id", label.alias("label"), vector.alias("vector"))
    return mine(rows, rows.where("vec_id % 100 = 0"))
