"""Applying per-text code to Arrow batches in pieces of bounded size."""

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from barforge.session import ship_package

PIECE_CHARS = 1_000_000
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_LIMIT = 8_000_000


def prepare(spark: SparkSession) -> None:
    """Ready a session for Python jobs on whole texts: the package is there on all
    executors, and an Arrow batch holds a few megabytes, however long the texts are."""
    ship_package(spark)
    spark.conf.set(BATCH_BYTES, str(BATCH_LIMIT))


def release_memory() -> None:
    """Give freed memory back to the system, which allocators keep otherwise: workers live
    on between tasks, beside others on the same machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def pieces(texts: list, limit: int = PIECE_CHARS) -> Iterator[list[str]]:
    """Cut a batch into runs of whole texts of about ``limit`` characters (null: empty).

    A text longer than the limit forms a piece of its own; no text is cut.
    """
    piece, size = [], 0
    for text in texts:
        text = text or ""
        if piece and size + len(text) > limit:
            yield piece
            piece, size = [], 0
        piece.append(text)
        size += len(text)
    if piece:
        yield piece
    del piece
    release_memory()


def text_function(
    spark: SparkSession, rows_of: Callable[[list[str]], dict[str, list]], schema: str, fields: dict[str, pa.DataType]
) -> Callable[[Column | str], Column]:
    """A column function returning a struct, computed piece by piece in Arrow batches.

    ``rows_of`` maps a list of texts to one list or Arrow array of values per field.
    ``schema`` and ``fields`` describe the same struct, for Spark and for Arrow.
    """
    prepare(spark)

    def apply(texts: pa.Array) -> pa.Array:
        parts: dict[str, list] = {name: [] for name in fields}
        for piece in pieces(texts.to_pylist()):
            for name, values in rows_of(piece).items():
                parts[name].append(values if isinstance(values, pa.Array) else pa.array(values, fields[name]))
        arrays = [pa.concat_arrays(parts[n]) if parts[n] else pa.array([], fields[n]) for n in fields]
        return pa.StructArray.from_arrays(arrays, fields=[pa.field(n, t) for n, t in fields.items()])

    # Marked so that a filter on the result doesn't run the function a second time.
    return F.arrow_udf(apply, schema).asNondeterministic()
