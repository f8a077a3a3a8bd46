"""Landing a backlog of messages in delivery order, so that a stream can follow it.

A file stream takes files in the order in which they were written. A collector that writes as
messages arrive keeps that order by itself. A backlog from elsewhere, in files of any order and
size, is put in order here: it is sorted once into slices of consecutive ``seq`` values, and the
slices are then landed one after the other. A slice can be cut into several files, so that all
cores write and read it; a stream that takes as many files at a time gets it whole.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge import schemas
from barforge.session import work_dir

ROWS_PER_BATCH = 4_000_000
LEAST_ROWS = 1_000
"""The fewest rows for which a slice is cut into one more file."""
MOST_FILES = 24


def files_per_batch(rows_per_file: int = ROWS_PER_BATCH) -> int:
    """Into how many files slices of ``rows_per_file`` rows are cut."""
    return min(MOST_FILES, max(1, rows_per_file // LEAST_ROWS))


def land_in_order(messages: DataFrame, folder: str, rows_per_file: int = ROWS_PER_BATCH, files: int = 1) -> int:
    """Append ``messages`` to the landing ``folder``; returns the number of slices.

    Everything that landed there before must have been followed already or have a smaller
    ``seq``. A slice of about ``rows_per_file`` rows is one file, or is cut into ``files`` files;
    followed that many files at a time, it bounds a micro-batch.
    """
    spark = messages.sparkSession
    count = messages.count()
    if not count:
        return 0
    messages = messages.select(*schemas.MESSAGES.fieldNames())
    if count <= rows_per_file:
        messages.repartition(files).write.mode("append").parquet(folder)
        return 1
    slices, staged = -(-count // rows_per_file), work_dir(spark, "landing-order")
    ordered = messages.repartitionByRange(slices * files, "seq")
    number = F.floor(F.spark_partition_id() / files).cast("int")
    ordered.withColumn("slice", number).write.partitionBy("slice").parquet(staged)
    held = [r["slice"] for r in spark.read.parquet(staged).select("slice").distinct().collect()]
    for number in sorted(held):
        part = spark.read.schema(schemas.MESSAGES).parquet(f"{staged}/slice={number}")
        part.repartition(files).write.mode("append").parquet(folder)
    return len(held)
