"""The bar service: however it is cut, stopped or started again, the bars are the same."""

import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barforge.operators import cursors, updates
from barforge.plans import service, store_jobs
from barforge.plans.backfill import backfill_handover
from barforge.sources.landing import land_in_order
from barforge.sources.store import read_store
from barforge.sources.tables import read_feed_config, read_history, read_messages
from barforge.streaming.live import run_until_caught_up
from barforge.streaming.service import BarService, OutOfOrder
from barforge.streaming.silence import SilenceAlarm, silences
from tests.sql_compare import compare


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def wanted(spark, data):
    """The handover bars after the stored cursors, from the batch job."""
    held = cursors.default_cursors(store_jobs.stored_bars(spark, data), read_feed_config(spark, data))
    return cursors.after_cursor(backfill_handover(spark, data), held).toPandas()


def halves(spark, data):
    messages = read_messages(spark, data)
    middle = messages.approxQuantile("seq", [0.5], 0.0)[0]
    return messages.where(f"seq <= {middle:.0f}"), messages.where(f"seq > {middle:.0f}")


def started(spark, data, scratch, name, **kw):
    return BarService(spark, read_feed_config(spark, data), f"{scratch}/store", f"{scratch}/{name}",
                      stored=store_jobs.stored_bars(spark, data), history=read_history(spark, data), **kw)


def test_cuts_and_a_second_start_change_nothing(spark, data, scratch, wanted):
    store = f"{scratch}/store"
    got = service.live_takeover(spark, data, store, rows_per_file=400).select(*wanted.columns).toPandas()
    assert not compare(got, wanted)
    again = service.live_takeover(spark, data, store)
    assert again.count() == len(wanted)


def test_restart_from_the_store_alone(spark, data, scratch, wanted):
    first, _ = halves(spark, data)
    land_in_order(first, f"{scratch}/landing")
    run_until_caught_up(started(spark, data, scratch, "lost").follow(f"{scratch}/landing"))
    before = read_store(spark, f"{scratch}/store").count()
    assert 0 < before < len(wanted)
    got = service.live_takeover(spark, data, f"{scratch}/store").select(*wanted.columns).toPandas()
    assert not compare(got, wanted)


def test_keeps_running_while_messages_land(spark, data, scratch, wanted):
    first, second = halves(spark, data)
    land_in_order(first, f"{scratch}/landing")
    running = started(spark, data, scratch, "kept")
    query = running.follow(f"{scratch}/landing", every="1 second")
    query.processAllAvailable()
    land_in_order(second, f"{scratch}/landing")
    time.sleep(2)
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    running.finish(2)
    assert not compare(read_store(spark, f"{scratch}/store").select(*wanted.columns).toPandas(), wanted)


def test_slices_land_in_order_and_in_several_files(spark, data, scratch):
    messages = read_messages(spark, data)
    slices = land_in_order(messages, f"{scratch}/landing", rows_per_file=messages.count() // 3, files=5)
    files = sorted(Path(f"{scratch}/landing").glob("*.parquet"), key=lambda f: f.stat().st_mtime_ns)
    assert slices > 2 and len(files) == 5 * slices
    seqs = [spark.read.parquet(*map(str, files[i:i + 5])).agg(F.min("seq"), F.max("seq")).first() for i in range(0, len(files), 5)]
    assert all(before[1] < after[0] for before, after in zip(seqs, seqs[1:]))
    assert spark.read.parquet(f"{scratch}/landing").exceptAll(messages).isEmpty()


def test_a_micro_batch_with_pings_scans_its_log_for_late_updates_once(spark, data, monkeypatch):
    mark, calls = updates.with_prior_newest, []
    monkeypatch.setattr(updates, "with_prior_newest", lambda *args, **kw: calls.append(args) or mark(*args, **kw))
    assert service.upload_watchdog(spark, data).agg(F.sum("uploads")).first()[0] > 0
    assert len(calls) == 1


def test_messages_out_of_order_stop_the_service(spark, data, scratch):
    first, second = halves(spark, data)
    running = started(spark, data, scratch, "order")
    running.take(second, 0)
    with pytest.raises(OutOfOrder):
        running.take(first, 1)


def test_silence_is_reported_before_the_series_speaks_again(spark, scratch):
    # Made-up messages of two series, one of which stays away for ten minutes.
    value = ('{"data": {"e": "kline", "s": "%s", "k": {"t": 60000, "o": "1", "h": "1", "l": "1", "c": "1", '
             '"v": "1", "q": "1", "n": 1, "V": "1", "Q": "1"}}}')
    rows = [(s, "perp", s, value % "AUSDT") for s in range(0, 1000, 100)] + [(1, "perp", 1, value % "BUSDT"), (601, "perp", 601, value % "BUSDT")]
    log = spark.createDataFrame(rows, "seq long, market string, at long, value string").selectExpr(
        "seq", "market", "timestamp_seconds(at) AS received_at", "value")
    alarm = SilenceAlarm(spark, f"{scratch}/alarms", f"{scratch}/carried")
    for number, (low, high) in enumerate([(0, 301), (301, 302), (302, 500), (500, 600), (600, 2000)]):
        alarm.take(log.where(f"seq >= {low} AND seq < {high}"), number)
    raised = spark.read.parquet(f"{scratch}/alarms").orderBy("raised").collect()
    assert [(r.symbol, r.since, r.until, r.raised) for r in raised] == [
        ("BUSDT", 1_000_000, None, 400_000_000), ("BUSDT", 1_000_000, 601_000_000, 900_000_000)]
    found = silences(spark, f"{scratch}/alarms").collect()
    assert [(r.symbol, (r.resumed_at - r.quiet_since).total_seconds()) for r in found] == [("BUSDT", 600)]
