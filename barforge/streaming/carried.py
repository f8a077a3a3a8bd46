"""Tables that a stream hands on from one micro-batch to the next.

Each micro-batch reads the version its predecessor saved and saves its own. A version is never
changed: a micro-batch that is repeated after a failure starts from the same version as the
first time and saves equal rows once more, which count once.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class Carried:
    """The versions of one table, kept below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType | str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.schema = spark.createDataFrame([], schema).schema

    def before(self, batch_id: int) -> DataFrame:
        """What the micro-batch before ``batch_id`` saved; the first one finds an empty table."""
        if batch_id == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/{batch_id - 1}/*").distinct()

    def save(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.select(*self.schema.fieldNames())
        rows.write.parquet(f"{self.folder}/{batch_id}/{uuid.uuid4().hex[:12]}")
