"""Jobs over the stored bar tables and the watchdog tables.

The stored tables are ``bars_5m`` and ``bars_1h`` under ``data_dir``; either may
be missing, which counts as empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import audits, cursors
from barforge.session import work_dir
from barforge.sources.store import read_stored_bars, route_counts, table_id
from barforge.sources.tables import read_feed_config, read_history, read_monitors, read_pings, stage, table_path


def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored_bars(spark, table_path(data_dir, "bars_5m"), table_path(data_dir, "bars_1h"))


def scan_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stored bar tables as one typed frame, duplicates kept."""
    return stored_bars(spark, data_dir)


def route_bars(spark: SparkSession, data_dir: str, stem: str = "ohlcv", out_dir: str | None = None) -> DataFrame:
    """Write the stored bars, copies included, to one table per target below
    ``out_dir``, and count what each table holds per market and interval."""
    out_dir = out_dir or work_dir(spark, "route-bars")
    bars = stored_bars(spark, data_dir)
    bars = bars.withColumn("table_id", table_id(stem, F.col("market"), F.col("interval")))
    written = [r["table_id"] for r in bars.select("table_id").distinct().collect()]
    for name in written:
        bars.where(F.col("table_id") == name).drop("table_id").write.parquet(f"{out_dir}/{name}")
    held = bars.drop("table_id").limit(0)
    for name in written:
        held = held.unionByName(spark.read.schema(held.schema).parquet(f"{out_dir}/{name}"))
    return route_counts(held, stem)


def last_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored bar per configured series and interval."""
    return cursors.last_timestamps(stored_bars(spark, data_dir), read_feed_config(spark, data_dir))


def default_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A cursor for every configured series and interval (0 without bars)."""
    return cursors.default_cursors(stored_bars(spark, data_dir), read_feed_config(spark, data_dir))


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """History restart point per configured series, in ms."""
    cfg = read_feed_config(spark, data_dir)
    return cursors.resume_points(cursors.default_cursors(stored_bars(spark, data_dir), cfg), cfg)


def cursor_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both interval cursors and the resume point per configured series."""
    return cursors.cursor_recovery(stored_bars(spark, data_dir), read_feed_config(spark, data_dir))


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed history of configured series from their resume points on."""
    resume = stage(spark, resume_points(spark, data_dir), work_dir(spark, "resume-points"))
    return cursors.scan_history(read_history(spark, data_dir), resume)


def audit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bar keys held more than once, and whether the copies agree."""
    return audits.audit_duplicates(stored_bars(spark, data_dir))


def bar_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicated keys and missing buckets of the stored bar tables."""
    return audits.bar_store_audit(stored_bars(spark, data_dir))


def audit_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchdog status of every monitor at the newest time the tables show."""
    return audits.audit_freshness(read_monitors(spark, data_dir), read_pings(spark, data_dir))


def audit_bar_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars that are missing, extra or different compared with closed
    bars rebuilt from both landed logs, within each stored series' span."""
    from barforge.plans.candles import settle_log, update_log
    from barforge.operators.bars import newest_minutes, resample_multi

    log = update_log(spark, data_dir)
    rebuilt = resample_multi(settle_log(log), newest=newest_minutes(log))
    return audits.audit_bar_drift(stored_bars(spark, data_dir), rebuilt)
