"""Nearest neighbours by inner product with a forest of hash prefixes.

Vectors are cut into blocks of bounded size. In a block, each tree gives every vector a
long string of bits (the sides of random planes it lies on) and keeps the strings sorted. The
forest of a block is built once and stored. A query finds its longest matching prefix in every
tree; then all trees ascend together, one bit at a time, and the vectors below the shared
prefixes are scored exactly. The ascent ends when three times as many vectors as before have left
the nearest ones as they were: soon among vectors with clusters. Among vectors without any, most
queries reach the top, below which all vectors lie; these are scored together, in one product of
matrices. The nearest of all blocks are merged.

An extra coordinate gives all vectors of a block the same length, so that a small angle
means a large inner product, whatever the lengths were.

Defined results: vectors that are null, empty, all zero, or hold a null or non-finite
component take no part; ties go to the smaller id; a query is never its own neighbour;
vectors of another length than the query's are no candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.batches import prepare, release_memory
from barforge.llm.meetings import meetings, place
from barforge.session import work_dir
from barforge.sources.tables import read_table, stage

TREES = 32
BITS = 24
BLOCK_ROWS = 8192
PATIENCE = 3
"""How many times as many vectors must leave the nearest ones unchanged to end an ascent."""
STEP = 1.4
"""How many times as many vectors, at least, an ascent looks at next."""
TOGETHER = 256
"""Queries searched at a time."""

FOREST = "width int, block int, ids array<long>, vectors array<double>, orders array<int>, strings array<int>"


@cache
def _planes(width: int) -> np.ndarray:
    """Random planes through vectors with one extra coordinate, the same in every process."""
    return np.random.default_rng(17).standard_normal((TREES, width + 1, BITS))


def _strings(vectors: np.ndarray, extra: np.ndarray) -> np.ndarray:
    """The bits of every vector in every tree, as numbers."""
    longer, powers = np.column_stack([vectors, extra]), 1 << np.arange(BITS)[::-1]
    return np.stack([(longer @ planes > 0) @ powers for planes in _planes(vectors.shape[1])]).astype(np.int32)


@dataclass
class Forest:
    """The vectors of one block and, per tree, their order by string and the sorted strings."""

    ids: np.ndarray
    vectors: np.ndarray
    orders: np.ndarray
    strings: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "Forest":
        lengths = (vectors**2).sum(axis=1)
        strings = _strings(vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0)))
        orders = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        return cls(ids, vectors, orders, np.take_along_axis(strings, orders, axis=1))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, count: int) -> Iterator[tuple]:
        """Yields ``query_id, ids, scores`` of the nearest found, and how many vectors were scored."""
        for at in range(0, len(queries), TOGETHER):
            yield from self._search(query_ids[at : at + TOGETHER], queries[at : at + TOGETHER], count)

    def _search(self, query_ids: np.ndarray, queries: np.ndarray, count: int) -> Iterator[tuple]:
        free = np.arange(BITS + 1, dtype=np.int32)[:, None]
        low = _strings(queries, np.zeros(len(queries)))[:, None] >> free << free
        starts = np.stack([np.searchsorted(s, x) for s, x in zip(self.strings, low)])
        ends = np.stack([np.searchsorted(s, x) for s, x in zip(self.strings, low + (1 << free))])
        left = []
        for k, (query_id, query) in enumerate(zip(query_ids, queries)):
            now, scored = self._ascend(starts[:, :, k], ends[:, :, k], query_id, query, count)
            if now is None:
                left.append(k)
            else:
                yield query_id, self.ids[now], (self.vectors[now] * query).sum(axis=1), scored
        everything = np.arange(len(self.ids))
        for k, rough in zip(left, queries[left] @ self.vectors.T):
            now = self._nearest(everything, rough, query_ids[k], queries[k], count)
            yield query_ids[k], self.ids[now], (self.vectors[now] * queries[k]).sum(axis=1), len(everything)

    def _ascend(
        self, starts: np.ndarray, ends: np.ndarray, query_id: int, query: np.ndarray, count: int
    ) -> tuple[np.ndarray | None, int]:
        """The nearest rows and how many were scored; None if only the top, with all rows, can tell."""
        best, last_change, seen = np.zeros(0, np.int64), 0, count
        scored = np.zeros(len(self.ids), bool)
        for level, reached in enumerate((ends - starts).sum(axis=0)[:BITS]):
            if reached < STEP * seen:
                continue
            seen, below = reached, scored.copy()
            spans = zip(self.orders, starts[:, level].tolist(), ends[:, level].tolist())
            below[np.concatenate([order[start:end] for order, start, end in spans])] = True
            rows = np.concatenate([best, np.flatnonzero(below & ~scored)])
            now, scored = self._nearest(rows, self.vectors[rows] @ query, query_id, query, count), below
            total = np.count_nonzero(scored)
            if len(now) < count or not np.array_equal(now, best):
                best, last_change = now, total
            elif total >= PATIENCE * last_change:
                return now, total
            if 2 * PATIENCE * last_change > len(self.ids):
                break  # to be sure would take most vectors anyway
        return None, 0

    def _nearest(self, rows: np.ndarray, rough: np.ndarray, query_id: int, query: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` rows with the largest product, nearest first, ties to the smaller id.

        ``rough`` holds the products up to rounding.
        """
        others = self.ids[rows] != query_id
        rows, rough = rows[others], rough[others]
        if len(rows) > count:
            limit = np.partition(rough, len(rows) - count)[len(rows) - count]
            rows = rows[rough >= limit - 1e-9 * max(1.0, abs(limit))]
        # Summed row by row, so that equal vectors get equal scores.
        scores = (self.vectors[rows] * query).sum(axis=1)
        return rows[np.lexsort((self.ids[rows], -scores))[:count]]


def usable(vector: str) -> Column:
    """Whether a vector can take part."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_forests(vectors: DataFrame) -> DataFrame:
    """One forest per block of ``vec_id, embedding, width`` rows, as lists."""
    blocks = vectors.count() // BLOCK_ROWS + 1

    def build(table: pa.Table) -> pa.Table:
        matrix = table["embedding"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        forest = Forest.build(table["vec_id"].to_numpy(), matrix)
        head = {name: pa.array([table[name][0].as_py()], pa.int32()) for name in ("width", "block")}
        lists = {"ids": forest.ids, "vectors": matrix, "orders": forest.orders, "strings": forest.strings}
        return pa.table(head | {name: pa.array([values.ravel()]) for name, values in lists.items()})

    return vectors.withColumn("block", place(blocks)).groupBy("width", "block").applyInArrow(build, FOREST)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` nearest ``vectors`` of each of the ``queries`` (both ``vec_id, embedding``).

    Columns: ``query_id, rank`` (from 1), ``vec_id, score``.
    """
    spark = vectors.sparkSession
    prepare(spark)
    folder = work_dir(spark, "neighbours")
    vectors, queries = (
        t.where(F.col("vec_id").isNotNull() & usable("embedding"))
        .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("width"))
        for t in (vectors, queries)
    )
    forests = stage(spark, build_forests(vectors), f"{folder}/forests")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids, flat, orders, strings = (batch[n][at].values.to_numpy() for n in ("ids", "vectors", "orders", "strings"))
                forest = Forest(ids, flat.reshape(len(ids), -1), orders.reshape(TREES, -1), strings.reshape(TREES, -1))
                asked = batch["queries"][at].values
                matrix = asked.field("embedding").flatten().to_numpy().reshape(len(asked), -1)
                found = [(np.full(len(i), q), i, s) for q, i, s, _ in forest.search(asked.field("vec_id").to_numpy(), matrix, count)]
                columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0)] * 3
                types = (pa.int64(), pa.int64(), pa.float64())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "vec_id", "score"])
        release_memory()

    found = meetings(forests, queries).mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one. Columns: ``query_id, rank, vec_id, score``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
