"""Loading history range by range, with a fetch function from the caller."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCHED = "market string, symbol string, chunk_start_ms long, pos long, value string"


def fetch_ranges(chunks: DataFrame, fetch: Callable[[str, str, int, int], Iterable[str]], rows_per_batch: int = 10_000) -> DataFrame:
    """Fetch the candles of each of the ``chunks`` (``market, symbol, chunk_start_ms, chunk_end_ms``).

    ``fetch(market, symbol, start_ms, end_ms)`` yields history rows as JSON arrays. It runs in
    parallel, one task per chunk, and is repeated if a task is, so it must return the same rows
    again. Rows are passed on while they arrive; a chunk is never held whole. Columns: those of
    the chunk's key, ``pos`` (from 0 in each chunk) and ``value``.
    """
    tasks = max(1, chunks.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (row for batch in batches for row in batch.to_pylist()):
            key = [chunk["market"], chunk["symbol"], chunk["chunk_start_ms"]]
            held, first = [], 0
            for value in fetch(*key, chunk["chunk_end_ms"]):
                held.append(value)
                if len(held) == rows_per_batch:
                    yield _batch(key, first, held)
                    held, first = [], first + len(held)
            yield _batch(key, first, held)

    keyed = chunks.select("market", "symbol", "chunk_start_ms", "chunk_end_ms")
    return keyed.repartition(tasks, *map(F.col, keyed.columns)).mapInArrow(run, FETCHED)


def _batch(key: list, first: int, values: list[str]) -> pa.RecordBatch:
    n = len(values)
    columns = [pa.array([key[0]] * n, pa.string()), pa.array([key[1]] * n, pa.string()), pa.array([key[2]] * n, pa.int64()),
               pa.array(range(first, first + n), pa.int64()), pa.array(values, pa.string())]
    return pa.record_batch(columns, ["market", "symbol", "chunk_start_ms", "pos", "value"])
