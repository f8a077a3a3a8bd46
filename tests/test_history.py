"""Jobs over the whole history: chunks, newer revisions, mergeable states and correlations."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barforge.operators import bars, returns, updates
from barforge.operators.states import merge_states, slot_states
from barforge.operators.universe import select_symbols
from barforge.plans import backfill, history
from barforge.schemas import CANDLE_MEASURES, SERIES
from barforge.sources import feed
from barforge.sources.ranges import fetch_ranges
from barforge.sources.store import append_bars, read_store
from barforge.sources.tables import read_all_history, read_feed_config
from tests.sql_compare import compare

LOGS = ["candle_messages", "candle_history", "candle_archive", "feed_config", "bars_5m", "bars_1h"]


def plain_candles(spark, data):
    rows = select_symbols(feed.history_updates(read_all_history(spark, data)), read_feed_config(spark, data))
    return updates.latest_revision(rows).select(*SERIES, "timestamp", *CANDLE_MEASURES)


def test_chunks_hold_the_candles_of_both_history_tables(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    for _ in range(2):
        chunks = history.backfill_chunks(spark, data, out_dir=scratch).toPandas()
    written = spark.read.parquet(f"{scratch}/candles")
    assert chunks.groupby(SERIES).size().max() > 1
    assert (chunks.chunk_end_ms - chunks.chunk_start_ms == history.CHUNK_CANDLES * 60_000 - 1).all()
    counted = {tuple(r) for r in written.groupBy(*SERIES, "chunk_start_ms").count().collect()}
    assert counted == {(*r[:3], r[4]) for r in chunks.itertuples(index=False) if r[4]}
    got = written.select(*SERIES, "timestamp", *CANDLE_MEASURES).toPandas()
    assert not compare(got, plain_candles(spark, data).toPandas())


def test_chunks_fetched_one_by_one_give_the_same_candles(spark, data_root):
    data = f"{data_root}/sf0.001"
    names = ["candle_archive", "candle_history"]

    def fetch(market, symbol, start_ms, end_ms):
        same = [("market", "=", market), ("symbol", "=", symbol)]
        for name in names:
            for value in pq.read_table(f"{data}/{name}.parquet", columns=["value"], filters=same)["value"].to_pylist():
                if value.endswith("]") and start_ms <= int(json.loads(value)[0] or -1) <= end_ms:
                    yield value

    chunks = history.backfill_chunks(spark, data).select(*SERIES, "chunk_start_ms", "chunk_end_ms")
    fetched = fetch_ranges(chunks, fetch, rows_per_batch=100).withColumn("seq", F.col("chunk_start_ms"))
    minutes = feed.history_updates(fetched).select(*SERIES, "timestamp").distinct()
    assert not compare(minutes.toPandas(), plain_candles(spark, data).select(*SERIES, "timestamp").toPandas())


def test_newer_revisions_replace_stored_candles(spark, data_root, scratch):
    source, data = f"{data_root}/sf0.001", f"{scratch}/data"
    for name in LOGS:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    jobs = {"settled": backfill.settle_candles, "chunks": lambda s, d, out_dir: history.backfill_chunks(s, d, out_dir=out_dir)}
    for name, job in jobs.items():
        job(spark, data, out_dir=f"{scratch}/{name}")
    # A made-up fetch that revises the newest minute of a series.
    last = backfill.settle_candles(spark, data).orderBy(F.desc("timestamp")).first()
    value = json.dumps([last.timestamp * 1000, *["7.5"] * 5, 0, "7.5", 7, "7.5", "7.5", "0"])
    row = [(2**60, 0, last.market, last.symbol, value)]
    revised = spark.createDataFrame(row, "seq long, pos long, market string, symbol string, value string")
    revised.withColumn("fetched_at", F.timestamp_seconds(F.lit(last.timestamp + 90))).write.mode("append").parquet(
        f"{data}/candle_history.parquet")
    again = backfill.settle_candles(spark, data, f"{scratch}/settled")
    assert not compare(again.toPandas(), backfill.settle_candles(spark, data).toPandas())
    assert again.where((F.col("timestamp") == last.timestamp) & (F.col("cl") == 7.5)).count() == 1
    jobs["chunks"](spark, data, f"{scratch}/chunks")
    held = spark.read.parquet(f"{scratch}/chunks/candles")
    assert held.where(f"timestamp = {last.timestamp} AND symbol = '{last.symbol}'").orderBy(F.desc("seq")).first().cl == 7.5


def test_restated_bars_take_the_place_of_stored_ones(spark, data_root, scratch):
    stored = history.stored_bars(spark, f"{data_root}/sf0.001").dropDuplicates(["market", "interval", "symbol", "timestamp"])
    append_bars(spark, stored, scratch)
    changed = stored.where("timestamp % 7200 = 0").withColumn("cl", F.col("cl") + 1)
    added = stored.where("interval = '1h'").limit(2).withColumn("timestamp", F.col("timestamp") + 10**8)
    for _ in range(2):
        append_bars(spark, changed.unionByName(added), scratch, replace=True)
    same = stored.where("timestamp % 7200 != 0")
    assert not compare(read_store(spark, scratch).toPandas(), same.unionByName(changed).unionByName(added).toPandas())
    assert spark.read.parquet(f"{scratch}/ohlcv").groupBy("market", "symbol", "timestamp").count().agg(F.max("count")).first()[0] == 2


@pytest.mark.parametrize("interval", ["5m", "15m", "1h", "1d"])
def test_merged_states_equal_bars_from_candles(spark, interval):
    # Made-up candles with missing minutes and slots, and one minute whose low is 0.
    value = lambda seed: F.round(30_000 + 50 * F.rand(seed), 2)
    rows = spark.range(4000).where("id % 7 != 3 AND id % 100 > 20").select(
        F.lit("perp").alias("market"), F.when(F.col("id") % 2 == 0, "A").otherwise("B").alias("symbol"),
        (F.col("id") * 60).alias("timestamp"), *[value(i).alias(m) for i, m in enumerate(CANDLE_MEASURES)],
    ).withColumn("lo", F.when(F.col("timestamp") == 600, 0.0).otherwise(F.col("lo"))).checkpoint()
    want = bars.resample(rows, [interval]).drop("interval", "interval_sec")
    got = merge_states(slot_states(rows), {"5m": 300, "15m": 900, "1h": 3600, "1d": 86400}[interval])
    assert not compare(got.toPandas(), want.toPandas())


def test_correlations_of_still_and_scaled_symbols(spark):
    # Made-up closes: B is A times ten, C never moves, D has too few hours.
    closes = {"A": [1, 2, 3, 2, 5], "B": [10, 20, 30, 20, 50], "C": [4] * 5, "D": [1, 2, 0, 2, 3]}
    rows = [("perp", s, 3600 * i, float(c)) for s, cs in closes.items() for i, c in enumerate(cs)] * 2
    found = returns.hourly_returns(spark.createDataFrame(rows, "market string, symbol string, timestamp long, cl double"))
    got = {(r.symbol_a, r.symbol_b): (r.hours, r.corr) for r in returns.return_correlations(found).collect()}
    assert got == {("A", "B"): (4, pytest.approx(1)), ("A", "C"): (4, None), ("B", "C"): (4, None)}
