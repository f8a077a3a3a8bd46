"""Reading the landed tables with declared schemas.

Every table lives at ``<data_dir>/<name>.parquet``. Readers never infer a
schema: a column with another type fails the read instead of drifting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from barforge import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one landed table; with ``schema`` the read is declared, not inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a CPU-heavy input over the cluster when it arrives in fewer
    splits than there are task slots (a small log landed as one file).

    Large inputs already have many splits and are returned unchanged, so this
    never adds a shuffle at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed live feed, spread for JSON decoding."""
    return spread(read_table(spark, data_dir, "candle_messages", schemas.MESSAGES))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed history fetches, spread for JSON decoding."""
    return spread(read_table(spark, data_dir, "candle_history", schemas.HISTORY))


def read_all_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed history fetches with those of the archive, if there is one."""
    archive = read_optional(spark, table_path(data_dir, "candle_archive"), schemas.HISTORY)
    return spread(read_table(spark, data_dir, "candle_history", schemas.HISTORY).unionByName(archive))


def read_feed_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_config", schemas.FEED_CONFIG)


def read_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitors", schemas.MONITORS)


def read_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pings", schemas.PINGS)


def read_optional(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a parquet table that may not exist yet; a missing path is an empty table.

    Only a missing path counts as empty: any other read error is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(getattr(err, "getCondition", lambda: "")() or "") or (
            "PATH_NOT_FOUND" in str(err)
        ):
            return spark.createDataFrame([], schema)
        raise


def stage(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in ``folder`` and read it back.

    Used where a computed table is read more than once (the typed update log
    feeds both passes of the late drop and the newest-minute lookup): later
    reads are pruned columnar scans instead of a second JSON decode, and the
    lineage is cut, so a lost executor never forces a re-decode.
    """
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)
