"""Every query with a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from barforge.plans import backfill, candles, derived, history, live, service, store_jobs, upkeep
from barforge.plans.expected_sql import QUERY_SQL
from tests.sql_compare import compare, duck

JOBS = {
    "time_bucket": candles.time_bucket, "open_excursions": candles.open_excursions,
    "log_range": candles.log_range, "close_diff": candles.close_diff, "slot_close": candles.slot_close,
    "resample_bars": candles.resample_bars, "closed_bars": candles.closed_bars,
    "drop_null_bars": candles.drop_null_bars, "resample_multi": candles.resample_multi,
    "route_bars": store_jobs.route_bars, "history_backfill": backfill.history_backfill,
    "incremental_resume": backfill.incremental_resume, "backfill_handover": backfill.backfill_handover,
    "settle_candles": backfill.settle_candles, "bar_store_audit": store_jobs.bar_store_audit,
    "events_hourly_bars": derived.events_hourly_bars, "lineitem_candle_bars": derived.lineitem_candle_bars,
    "series_coverage": candles.series_coverage, "scan_bars": store_jobs.scan_bars,
    "last_timestamps": store_jobs.last_timestamps, "default_cursors": store_jobs.default_cursors,
    "resume_points": store_jobs.resume_points, "cursor_recovery": store_jobs.cursor_recovery,
    "after_cursor": backfill.after_cursor, "scan_history": store_jobs.scan_history,
    "select_symbols": candles.select_symbols_job, "append_bars": backfill.append_bars,
    "audit_duplicates": store_jobs.audit_duplicates, "audit_gaps": candles.audit_gaps,
    "audit_feed_diff": candles.audit_feed_diff, "audit_freshness": store_jobs.audit_freshness,
    "audit_bar_drift": store_jobs.audit_bar_drift,
    "late_update_report": candles.late_update_report, "decode_updates": candles.decode_updates,
    "decode_history": candles.decode_history, "filter_candle_events": candles.filter_candle_events,
    "feed_errors": candles.feed_errors, "cast_candles": candles.cast_candles,
    "union_updates": candles.union_updates, "drop_late": candles.drop_late,
    "latest_revision": candles.latest_revision, "order_series": candles.order_series,
    "symbol_universe": candles.symbol_universe, "stream_updates": live.stream_updates,
    "stream_bars": live.stream_bars, "stream_drop_late": live.stream_drop_late,
    "stream_upsert": live.stream_upsert, "stream_emit_closed": live.stream_emit_closed,
    "stream_late_report": live.stream_late_report, "restate_bars": upkeep.restate_bars,
    "bar_store_repair": upkeep.bar_store_repair, "bar_store_compact": upkeep.bar_store_compact,
    "stream_restart": live.stream_restart, "live_takeover": service.live_takeover, "upload_watchdog": service.upload_watchdog,
    "stream_silence": service.stream_silence, "service_upkeep": upkeep.service_upkeep,
    "bar_store_prepend": history.bar_store_prepend, "daily_bars": history.daily_bars,
    "feed_outages": history.feed_outages, "return_correlations": history.return_correlations,
}
for _m in ["op", "hi", "lo", "cl", "volume", "amount", "trades", "buy_volume", "buy_amount", "twap", "twap_5m",
           "cl_std", "cl_diff_std", "hi_twap", "lo_twap", "hi_op_max", "lo_op_min", "ln_hi_lo_mean",
           "ln_hi_lo_sqr_mean"]:
    JOBS[f"bar_{_m}"] = getattr(candles, f"bar_{_m}")

SCALE = os.environ.get("TEST_SCALE", "sf0.001")


@pytest.mark.parametrize("name", sorted(set(JOBS) & set(QUERY_SQL)))
def test_query_matches_sql(spark, data_root, name):
    data = f"{data_root}/{SCALE}"
    got = JOBS[name](spark, data).toPandas()
    want = duck(data, QUERY_SQL[name])
    problems = compare(got, want)
    assert not problems, "\n".join(problems)


CORE = ["union_updates", "drop_late", "latest_revision", "resample_multi", "feed_errors", "audit_duplicates",
        "bar_store_audit", "cursor_recovery", "history_backfill", "audit_feed_diff",
        "restate_bars", "bar_store_repair", "bar_store_compact", "stream_late_report",
        "service_upkeep", "bar_store_prepend", "daily_bars", "feed_outages", "return_correlations"]


@pytest.mark.parametrize("name", CORE)
def test_odd_rows_match_sql(spark, data_root, name):
    data = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(data):
        data = os.path.join(data_root, "odd")
    if not os.path.isdir(data):
        pytest.skip("no odd tables next to the scale folders")
    problems = compare(JOBS[name](spark, data).toPandas(), duck(data, QUERY_SQL[name]))
    assert not problems, "\n".join(problems)
