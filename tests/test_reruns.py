"""Landed text is read strictly, and repeated runs change nothing."""

import pytest
from pyspark.sql import functions as F

from barforge.functions.numbers import finite_double, integer_long
from barforge.plans import backfill, candles, store_jobs
from barforge.schemas import MESSAGES, STORE_BAR_COLUMNS
from barforge.sources import feed
from barforge.sources.store import append_bars, read_store
from barforge.streaming.live import copy_stream


def test_only_whole_json_values_count(spark):
    # Made up for this test: one valid history row and others that are not a JSON value.
    texts = ["[1, 2]", "['1', 2]", "[NaN]", "[1] x", "[1]]", "[1] [2]", '[1],"z":[2]', '[1],"end":1,"z":[2]', "", None]
    rows = spark.createDataFrame(
        [(i, 0, "perp", "A", t) for i, t in enumerate(texts)], "seq long, pos long, market string, symbol string, value string")
    assert [r.seq for r in feed.classify_history(rows).where("reason != 'unparsable'").collect()] == [0]


def test_text_behind_a_message_is_found_without_a_second_parse(spark):
    # Made up for this test: a plain message, one with brackets inside and others with more behind them.
    value = '{"data": {"e": "kline", "s": "A"}}'
    inside = value.replace('"A"', '"},"')
    texts = [value, inside, value + ',"z":{}', value + ' ,"end":1,"z":2', value + '\n,"z":1', '1,"v":' + value]
    rows = spark.createDataFrame([(i, "perp", t) for i, t in enumerate(texts)], "seq long, market string, value string")
    assert sorted(r.seq for r in feed.classify_messages(rows).where("is_candle").collect()) == [0, 1]
    plain = rows.select("seq", feed._surely_single(F.col("value")).alias("plain"))
    assert [r.seq for r in plain.where("plain").collect()] == [0]


def test_only_json_messages_are_candle_events(spark):
    # Made up for this test: one valid message, one with single quotes and one with text behind it.
    value = '{"data": {"e": "kline", "s": "A"}}'
    rows = [(0, "perp", value), (1, "perp", value.replace('"', "'")), (2, "perp", value + " x")]
    rows = spark.createDataFrame(rows, "seq long, market string, value string")
    assert [r.seq for r in feed.filter_candle_events(rows).collect()] == [0]


def test_numbers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("4\n",), ("4",)], "x string")
    assert df.select(finite_double(F.col("x")), integer_long(F.col("x"))).collect() == [(None, None), (4.0, 4)]


def test_a_log_of_part_files_streams_like_a_single_file(spark, data_root, scratch):
    source = spark.read.schema(MESSAGES).parquet(f"{data_root}/sf0.001/candle_messages.parquet")
    source.repartition(3).write.parquet(f"{scratch}/log/candle_messages.parquet")
    copied = copy_stream(spark, f"{scratch}/log", f"{scratch}/out", f"{scratch}/checkpoint")
    assert copied.count() == source.count()


def test_the_store_returns_every_market_and_interval(spark, data_root, scratch):
    bars = store_jobs.stored_bars(spark, f"{data_root}/sf0.001").where("interval = '1h'").limit(3)
    other = bars.withColumn("interval", F.lit("15m")).unionByName(bars.withColumn("market", F.lit("futures")))
    append_bars(spark, other.select(*STORE_BAR_COLUMNS), f"{scratch}/store")
    held = {(r["market"], r["interval"]) for r in read_store(spark, f"{scratch}/store").collect()}
    assert {i for _, i in held} == {"15m", "1h"} and "futures" in {m for m, _ in held}


def test_a_second_resume_adds_nothing(spark, data_root, scratch):
    data, store = f"{data_root}/sf0.001", f"{scratch}/resumed"
    assert backfill.incremental_resume(spark, data, store).count() > 0
    assert backfill.incremental_resume(spark, data, store).count() == 0


def test_settling_again_changes_no_table(spark, data_root, scratch):
    data, out = f"{data_root}/sf0.001", f"{scratch}/settled"
    first = backfill.settle_candles(spark, data, out).count()
    rejects = spark.read.parquet(f"{out}/rejects").count()
    assert backfill.settle_candles(spark, data, out).count() == first
    assert spark.read.parquet(f"{out}/rejects").count() == rejects


def test_routed_tables_hold_all_rows(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    counts = store_jobs.route_bars(spark, data, out_dir=f"{scratch}/routed").collect()
    for r in counts:
        table = spark.read.parquet(f"{scratch}/routed/{r['table_id']}").where(F.col("market") == r["market"])
        assert table.count() == r["rows"]
    assert sum(r["rows"] for r in counts) == store_jobs.stored_bars(spark, data).count()


def test_strict_mode_fails_on_the_first_reject(spark, data_root):
    with pytest.raises(ValueError, match="rejected"):
        candles.feed_errors(spark, f"{data_root}/sf0.001", strict=True)
