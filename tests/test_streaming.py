"""The live job equals the batch result however the log is cut into files."""

import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from barforge.plans.expected_sql import QUERY_SQL
from barforge.schemas import STORE_BAR_COLUMNS
from barforge.sources.feed import feed_errors
from barforge.sources.store import read_store
from barforge.sources.tables import read_feed_config, read_messages
from barforge.streaming.live import run_live_bars
from tests.sql_compare import compare, duck


def land(spark, data, landing, files):
    msgs = read_messages(spark, data)
    bounds = msgs.approxQuantile("seq", [i / files for i in range(1, files)], 0.0) if files > 1 else []
    edges = [None, *bounds, None]
    t0 = time.time() - 10 * files
    for i in range(files):
        part = msgs
        if edges[i] is not None:
            part = part.where(F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("seq") <= edges[i + 1])
        tmp = f"{landing}-tmp-{i}"
        part.coalesce(1).write.parquet(tmp)
        (src,) = glob.glob(f"{tmp}/part-*.parquet")
        dst = f"{landing}/candle_messages-{i:04d}.parquet"
        os.makedirs(landing, exist_ok=True)
        os.rename(src, dst)
        os.utime(dst, (t0 + i, t0 + i))


@pytest.mark.parametrize("files", [1, 4])
def test_stream_equals_batch(spark, data_root, scratch, files):
    data = f"{data_root}/sf0.001"
    landing = f"{scratch}/landing"
    land(spark, data, landing, files)
    run_live_bars(spark, landing, f"{scratch}/store", f"{scratch}/ck", feed_config=read_feed_config(spark, data),
                  max_files_per_trigger=1)
    got = read_store(spark, f"{scratch}/store").select(*STORE_BAR_COLUMNS).toPandas()
    problems = compare(got, duck(data, QUERY_SQL["stream_bars"]))
    assert not problems, "\n".join(problems)
    # a second run over the same checkpoint and landing adds nothing
    run_live_bars(spark, landing, f"{scratch}/store", f"{scratch}/ck", feed_config=read_feed_config(spark, data))
    assert read_store(spark, f"{scratch}/store").count() == len(got)


def test_state_holds_only_open_buckets(spark, data_root):
    from barforge.plans import live

    held = live.stream_evict(spark, f"{data_root}/sf0.001").toPandas()
    assert len(held) > 0
    assert (held.held_candles <= 60).all()
    assert (held.oldest_held >= held.open_from).all()


def test_each_message_is_decoded_once_and_rejects_are_kept(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    land(spark, data, f"{scratch}/landing", 2)
    run_live_bars(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ck", max_files_per_trigger=1)
    assert len(glob.glob(f"{scratch}/ck/**/offsets", recursive=True)) == 1  # one stream reads the log
    columns = ["source", "seq", "pos", "market", "reason"]
    found = spark.read.parquet(f"{scratch}/store/_rejects").select(*columns)
    wanted = feed_errors(read_messages(spark, data), None).select(*columns)
    assert not wanted.isEmpty()
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()


def test_a_micro_batch_adds_one_file_a_date(spark, data_root, scratch):
    data, partitions = f"{data_root}/sf0.001", spark.conf.get("spark.sql.shuffle.partitions")
    land(spark, data, f"{scratch}/landing", 1)
    spark.conf.set("spark.sql.shuffle.partitions", 16)
    try:
        run_live_bars(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ck")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    dates = glob.glob(f"{scratch}/store/ohlcv*/date=*")
    assert dates and all(len(glob.glob(f"{date}/*.parquet")) == 1 for date in dates)
