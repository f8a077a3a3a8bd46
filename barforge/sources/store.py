"""The bar store: one Parquet table per market and interval, partitioned by date.

Table names follow a stem (``ohlcv`` by default): ``_spot`` is added for the spot
market and ``_<interval>`` for every interval but ``1h``, so perp hourly bars
land in the stem itself and spot five-minute bars in ``<stem>_spot_5m``.

Appends are replay-safe: before writing, the batch is anti-joined with the keys
already stored in the dates it touches, so a batch written twice (a retried
write, a replayed micro-batch, a rerun job) adds no rows. This assumes one
writer per table.

Stored rows are never changed or deleted. A restated bar is appended with a higher
``revision``, and readers take the newest revision of each bar; so a write that fails leaves
the store whole. Only dates that hold restated bars are compared for that.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import schemas
from barforge.functions.time import floor_div
from barforge.session import work_dir
from barforge.sources.tables import read_optional, stage
from barforge.schemas import SERIES, STORE_BAR_COLUMNS

DEFAULT_STEM = "ohlcv"
CURSOR_TABLE = "_cursors"


def table_id(stem: str, market: Column, interval: Column) -> Column:
    """Target table name of a bar."""
    return F.concat(
        F.lit(stem),
        F.when(market == "spot", F.lit("_spot")).otherwise(F.lit("")),
        F.when(interval == "1h", F.lit("")).otherwise(F.concat(F.lit("_"), interval)),
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an epoch-seconds column (the store's partition)."""
    return F.date_from_unix_date(floor_div(ts, 86400).cast("int"))


def route_counts(bars: DataFrame, stem: str = DEFAULT_STEM) -> DataFrame:
    """How many bars go to each target table: ``market, interval, table_id, rows``."""
    return bars.groupBy("market", "interval").agg(F.count(F.lit(1)).alias("rows")).select(
        "market", "interval", table_id(stem, F.col("market"), F.col("interval")).alias("table_id"), "rows"
    )


def read_stored_bars(spark: SparkSession, path_5m: str, path_1h: str) -> DataFrame:
    """Both stored bar tables as one frame with an ``interval`` column.

    A table that does not exist counts as empty; ``twap_5m`` is NULL on 5m rows.
    """
    b5 = read_optional(spark, path_5m, schemas.stored_bars(False))
    b1 = read_optional(spark, path_1h, schemas.stored_bars(True))
    b5 = b5.select(F.lit("5m").alias("interval"), "*", F.lit(None).cast("double").alias("twap_5m"))
    b1 = b1.select(F.lit("1h").alias("interval"), "*")
    return b5.unionByName(b1).select(*STORE_BAR_COLUMNS)


def _table_schema(with_twap_5m: bool):
    return schemas.stored_bars(with_twap_5m).add("revision", "long").add("date", "date")


def append_new(
    spark: SparkSession, rows: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None
) -> None:
    """Append the rows whose ``keys`` the table at ``path`` does not hold yet.

    Replaying the same rows adds nothing. Of a table partitioned by ``date``, only the
    dates between the first and the last of ``rows`` are read back for the check, and the
    rows of a date are brought together before the write. ``rows`` is read more than
    once: pass a staged or checkpointed table.
    """
    existing = read_optional(spark, path, rows.schema)
    if partition_by:
        first, last = rows.agg(F.min("date"), F.max("date")).first()
        if first is None:
            return
        existing = existing.where(F.col("date").between(F.lit(first), F.lit(last)))
    fresh = rows.join(existing.select(*keys), keys, "left_anti")
    if partition_by:
        fresh.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        fresh.write.mode("append").parquet(path)


def append_batch(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], batch_id: int) -> None:
    """Append what a micro-batch found, as a partition of its own.

    Only that partition is read back, so a repeated micro-batch adds nothing and the cost
    doesn't grow with what earlier ones wrote.
    """
    schema = rows.limit(0).withColumn("batch_id", F.lit(0).cast("long")).schema
    held = read_optional(spark, path, schema).where(F.col("batch_id") == batch_id)
    fresh = rows.join(held.select(*keys), keys, "left_anti").withColumn("batch_id", F.lit(batch_id).cast("long"))
    fresh.write.mode("append").partitionBy("batch_id").parquet(path)


def newest_revisions(rows: DataFrame) -> DataFrame:
    """Each stored bar once, as last restated; rows of dates without restated bars pass as they are."""
    revised = [r["date"] for r in rows.where("revision > 0").select("date").distinct().collect()]
    if not revised:
        return rows
    keys, touched = [*SERIES, "timestamp", "date"], F.col("date").isin(revised)
    values = [c for c in rows.columns if c not in keys]
    newest = F.max(F.struct(F.coalesce("revision", F.lit(0)).alias("_r"), *values)).alias("_row")
    merged = rows.where(touched).groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
    return rows.where(~touched).unionByName(merged)


def _restated(bars: DataFrame, table: DataFrame) -> DataFrame:
    """``bars`` with the revision that follows the stored one; those stored with equal values are left out."""
    keys = [*SERIES, "timestamp", "date"]
    values = [c for c in bars.columns if c not in (*keys, "revision")]
    dates = [r["date"] for r in bars.select("date").distinct().collect()]
    held = newest_revisions(table.where(F.col("date").isin(dates)))
    held = held.select(*keys, F.coalesce("revision", F.lit(0)).alias("_revision"), F.struct(*values).alias("_held"))
    joined = bars.join(held.dropDuplicates(keys), keys, "left")
    joined = joined.where(F.col("_held").isNull() | ~F.struct(*values).eqNullSafe(F.col("_held")))
    revision = F.coalesce(F.col("_revision") + 1, F.lit(0)).cast("long")
    spark = bars.sparkSession
    return stage(spark, joined.withColumn("revision", revision).select(*bars.columns), work_dir(spark, "restated"))


def append_bars(
    spark: SparkSession, bars: DataFrame, store_dir: str, stem: str = DEFAULT_STEM, replace: bool = False,
    staged: bool = False,
) -> list[str]:
    """Append bars (``MULTI_BAR_COLUMNS`` or ``STORE_BAR_COLUMNS``) to their tables.

    The batch is staged as a table once, unless it is ``staged`` already; then each
    target table gets exactly one write: the rows whose ``(market, symbol, timestamp)`` it does not hold yet,
    partitioned by UTC date. With ``replace``, a bar that is stored already with other
    values is restated. Returns the table names written. A per-series,
    per-interval record of the newest appended bar is added to ``_cursors``.
    """
    batch = bars.select(
        *STORE_BAR_COLUMNS, table_id(stem, F.col("market"), F.col("interval")).alias("table_id"),
        utc_date(F.col("timestamp")).alias("date"),
    )
    batch = batch if staged else stage(spark, batch, work_dir(spark, "appended-bars"))
    targets = batch.select("table_id", "interval").distinct().collect()
    written = []
    for t in sorted(targets, key=lambda r: r["table_id"]):
        path = f"{store_dir.rstrip('/')}/{t['table_id']}"
        schema = _table_schema(t["interval"] != "5m")
        part = batch.where(F.col("table_id") == t["table_id"]).withColumn("revision", F.lit(0).cast("long"))
        part = part.select(*schema.fieldNames())
        if replace:
            part = _restated(part, read_optional(spark, path, schema))
        append_new(spark, part, path, [*SERIES, "timestamp", *(["revision"] if replace else []), "date"], ["date"])
        written.append(t["table_id"])
    cursors = batch.groupBy("market", "interval", "symbol").agg(
        F.max("timestamp").alias("last_timestamp")
    )
    cursors.write.mode("append").parquet(f"{store_dir.rstrip('/')}/{CURSOR_TABLE}")
    return written


def read_store(spark: SparkSession, store_dir: str, stem: str = DEFAULT_STEM) -> DataFrame:
    """All bars the store holds, of every market and interval (``STORE_BAR_COLUMNS``).

    The log of appends tells which tables there are.
    """
    held = read_cursor_log(spark, store_dir).select(
        "interval", table_id(stem, F.col("market"), F.col("interval")).alias("table_id")
    )
    found = spark.createDataFrame([], schemas.stored_bars(True).add("interval", "string")).select(*STORE_BAR_COLUMNS)
    for interval, name in sorted(map(tuple, held.distinct().collect())):
        bars = read_optional(spark, f"{store_dir.rstrip('/')}/{name}", _table_schema(interval != "5m"))
        bars = newest_revisions(bars)
        if interval == "5m":
            bars = bars.withColumn("twap_5m", F.lit(None).cast("double"))
        found = found.unionByName(bars.withColumn("interval", F.lit(interval)).select(*STORE_BAR_COLUMNS))
    return found


def read_cursor_log(spark: SparkSession, store_dir: str) -> DataFrame:
    """Newest appended bar per ``(market, interval, symbol)`` from the cursor log."""
    schema = "market string, interval string, symbol string, last_timestamp long"
    log = read_optional(spark, f"{store_dir.rstrip('/')}/{CURSOR_TABLE}", schema)
    return log.groupBy("market", "interval", "symbol").agg(F.max("last_timestamp").alias("last_timestamp"))


def append_candles(spark: SparkSession, candles: DataFrame, path: str) -> None:
    """Append candles, with the ``seq`` and ``pos`` of their update, to a table partitioned by UTC date.

    A candle that is stored already from the same update is left out; one from another update
    is added, and :func:`read_candles` takes the later of the two.
    """
    dated = candles.withColumn("date", utc_date(F.col("timestamp")))
    append_new(spark, dated, path, [*SERIES, "timestamp", "seq", "pos", "date"], ["date"])


def read_candles(spark: SparkSession, path: str, schema) -> DataFrame:
    """Each stored candle once, from its latest update."""
    rows = read_optional(spark, path, schema)
    values = [c for c in rows.columns if c not in (*SERIES, "timestamp", "date", "seq", "pos")]
    latest = F.max(F.struct("seq", "pos", *values)).alias("_row")
    merged = rows.groupBy(*SERIES, "timestamp", "date").agg(latest)
    return merged.select(*SERIES, "timestamp", *[F.col(f"_row.{c}").alias(c) for c in ["seq", "pos", *values]])
