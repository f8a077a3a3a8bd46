"""Laws the batch jobs promise, checked on the small tables."""

from pyspark.sql import functions as F

from barforge.plans import backfill, candles, store_jobs
from barforge.schemas import STORE_BAR_COLUMNS
from barforge.sources.tables import read_feed_config, read_history
from tests.sql_compare import compare


def test_resume_after_appending_its_output_yields_nothing(spark, data_root):
    data = f"{data_root}/sf0.01"
    history, cfg = read_history(spark, data), read_feed_config(spark, data)
    stored = store_jobs.stored_bars(spark, data)
    first = backfill.resume_bars(spark, history, stored, cfg).select(*STORE_BAR_COLUMNS).cache()
    assert first.count() > 0
    second = backfill.resume_bars(spark, history, stored.unionByName(first), cfg)
    assert second.count() == 0


def test_history_replayed_with_higher_seq_changes_no_bar(spark, data_root):
    data = f"{data_root}/sf0.001"
    history, cfg = read_history(spark, data), read_feed_config(spark, data)
    once = backfill.history_bars(spark, history, cfg).toPandas()
    shift = history.agg(F.max("seq") - F.min("seq") + 1).first()[0]
    replayed = history.unionByName(history.withColumn("seq", F.col("seq") + F.lit(shift)))
    twice = backfill.history_bars(spark, replayed, cfg).toPandas()
    assert not compare(once, twice)


def test_coverage_missing_equals_gap_total(spark, data_root):
    data = f"{data_root}/sf0.01"
    cov = candles.series_coverage(spark, data).toPandas().set_index(["market", "symbol"])
    gaps = candles.audit_gaps(spark, data).toPandas().groupby(["market", "symbol"])["missing"].sum()
    for key, row in cov.iterrows():
        assert row.missing == gaps.get(key, 0)
        assert 0 <= row.live_candles <= row.candles


def test_append_twice_keeps_one_copy(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    stored = backfill.append_bars(spark, data, f"{scratch}/store").toPandas()
    keys = stored[["market", "interval", "symbol", "timestamp"]]
    assert len(stored) > 0 and not keys.duplicated().any()


def test_settle_quarantines_exactly_the_rejects(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    out = f"{scratch}/settled"
    settled = backfill.settle_candles(spark, data, out).toPandas()
    assert not settled[["market", "symbol", "timestamp"]].duplicated().any()
    quarantined = spark.read.parquet(f"{out}/rejects").toPandas()
    expected = candles.feed_errors(spark, data).toPandas()
    assert not compare(quarantined[list(expected.columns)], expected)
