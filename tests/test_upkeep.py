"""Scheduled runs, repair and compaction can be repeated without changing a store."""

import glob

from pyspark.sql import functions as F

from barforge.operators import updates
from barforge.operators.updates import latest_revision
from barforge.plans import backfill, store_jobs, upkeep
from barforge.schemas import CANDLE_MEASURES, STORE_BAR_COLUMNS
from barforge.sources.store import append_bars, read_cursor_log, read_store
from tests.sql_compare import compare


def test_scheduled_runs_add_up_to_one_full_run(spark, data_root, scratch):
    data, store = f"{data_root}/sf0.01", f"{scratch}/store"
    first = backfill.scheduled_runs(spark, data, store).toPandas()
    assert first.run_at.nunique() > 1 and (first.run_at % backfill.RUN_SECONDS == 0).all()
    assert not compare(first[STORE_BAR_COLUMNS], backfill.backfill_handover(spark, data).toPandas())
    assert not compare(backfill.scheduled_runs(spark, data, store).toPandas(), first)


def test_a_partial_update_never_replaces_a_final_one(spark):
    # Made up for this test: a final update, then a later partial one of the same minute.
    rows = [("perp", "AUSDT", 60, 1, 0, True, 1.0), ("perp", "AUSDT", 60, 2, 0, False, 2.0)]
    df = spark.createDataFrame(rows, "market string, symbol string, timestamp long, seq long, pos long, final boolean, op double")
    df = df.select("*", *[F.col("op").alias(m) for m in CANDLE_MEASURES if m != "op"])
    assert [r["cl"] for r in latest_revision(df, prefer_final=True).collect()] == [1.0]
    assert [r["cl"] for r in latest_revision(df).collect()] == [2.0]


def test_missing_bars_lie_between_stored_ones(spark, data_root):
    bars = store_jobs.stored_bars(spark, f"{data_root}/sf0.001").where("interval = '5m'").dropDuplicates(upkeep.BAR_KEY)
    times = [r[0] for r in bars.groupBy("timestamp").count().orderBy("timestamp").select("timestamp").collect()]
    hole = times[len(times) // 2]
    found = upkeep.missing_bars(bars, bars.where(F.col("timestamp") != hole))
    assert {r["timestamp"] for r in found.collect()} == {hole}
    assert upkeep.missing_bars(bars, bars).count() == 0


def test_a_second_repair_finds_nothing(spark, data_root, scratch):
    data, store = f"{data_root}/sf0.01", f"{scratch}/repaired"
    upkeep.bar_store_repair(spark, data, store)
    assert upkeep.bar_store_repair(spark, data, store).count() == 0


def test_compacting_leaves_one_file_per_table_and_day(spark, data_root, scratch):
    data, out = f"{data_root}/sf0.001", f"{scratch}/compact"
    once = upkeep.bar_store_compact(spark, data, out)
    days = once.select("market", "interval", F.floor(F.col("timestamp") / 86400)).distinct().count()
    assert len(glob.glob(f"{out}/ohlcv*/date=*/*.parquet")) == days
    append_bars(spark, once, f"{scratch}/again")
    assert not compare(read_store(spark, f"{scratch}/again").toPandas(), once.toPandas())


def test_a_compacted_service_store_goes_on_as_before(spark, data_root, scratch):
    old, new = f"{scratch}/old", f"{scratch}/new"
    bars = store_jobs.stored_bars(spark, f"{data_root}/sf0.001").dropDuplicates(upkeep.BAR_KEY)
    middle = bars.agg(F.expr("percentile_approx(timestamp, 0.5)")).first()[0]
    for part in (bars.where(F.col("timestamp") <= middle), bars.where(F.col("timestamp") > middle)):
        append_bars(spark, part, old)
    last = bars.where("interval = '1h'").orderBy(F.desc("timestamp"), "market", "symbol").limit(1)
    append_bars(spark, last.withColumn("cl", F.lit(-1.0)), old, replace=True)  # a restated bar, made up for this test
    held = upkeep.compact_store(spark, old, new)
    assert not compare(held.toPandas(), read_store(spark, old).toPandas())
    assert held.where("cl = -1").count() == 1 and held.count() == bars.count()
    assert not compare(read_cursor_log(spark, new).toPandas(), read_cursor_log(spark, old).toPandas())
    days = held.select("market", "interval", F.floor(F.col("timestamp") / 86400)).distinct().count()
    assert len(glob.glob(f"{new}/ohlcv*/date=*/*.parquet")) == days
    assert len(glob.glob(f"{new}/_cursors/*.parquet")) < len(glob.glob(f"{old}/_cursors/*.parquet"))
    append_bars(spark, held, new)
    assert read_store(spark, new).count() == bars.count()


def test_upkeep_settles_the_log_once(spark, data_root, monkeypatch):
    settle, calls = updates.settle, []
    monkeypatch.setattr(updates, "settle", lambda *args, **kw: calls.append(args) or settle(*args, **kw))
    assert upkeep.service_upkeep(spark, f"{data_root}/sf0.001").count() > 0
    assert len(calls) == 1
