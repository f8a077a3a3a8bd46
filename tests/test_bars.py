import math

import pytest

from barforge import schemas
from barforge.operators.bars import closed_bars, drop_null_bars, resample, resample_multi
from barforge.operators.updates import drop_late, latest_revision, settle
from tests.golden import GOLDEN_BARS, T0, golden_rows


def updates_df(spark, rows):
    return spark.createDataFrame(rows, schemas.UPDATES)


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=tol)


def test_golden_case(spark):
    candles = settle(updates_df(spark, golden_rows()), width=3)
    bars = resample_multi(candles).collect()
    got = {(r["interval"], r["timestamp"]): r.asDict() for r in bars}
    assert set(got) == set(GOLDEN_BARS)
    for key, expected in GOLDEN_BARS.items():
        for m, v in expected.items():
            assert close(got[key][m], v), (key, m, got[key][m], v)


@pytest.mark.parametrize("width", [1, 2, 4, 1000])
def test_block_width_does_not_change_late_drop(spark, width):
    kept = drop_late(updates_df(spark, golden_rows()), width).select("seq").collect()
    assert sorted(r["seq"] for r in kept) == [1, 2, 3, 5, 6, 7]


def test_same_delivery_never_drops_itself(spark):
    rows = [
        ("history", "perp", "X", 10, 0, T0 + 120, *[1.0] * 9),
        ("history", "perp", "X", 10, 1, T0, *[2.0] * 9),      # disorder inside one delivery
        ("history", "perp", "X", 11, 0, T0 + 60, *[3.0] * 9),  # older than delivery 10: late
        ("history", "perp", "X", 12, 0, T0 + 120, *[4.0] * 9), # equal minute: passes
        ("history", "perp", "Y", 11, 0, T0, *[5.0] * 9),       # other series unaffected
    ]
    kept = drop_late(updates_df(spark, rows), 1).select("symbol", "seq", "pos").collect()
    assert sorted(tuple(r) for r in kept) == [("X", 10, 0), ("X", 10, 1), ("X", 12, 0), ("Y", 11, 0)]


def test_latest_revision_takes_whole_row(spark):
    rows = [
        ("live", "perp", "X", 1, 0, T0, 1.0, 2.0, 0.5, 1.5, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("live", "perp", "X", 1, 1, T0, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0),
        ("live", "perp", "X", 0, 5, T0, 7.0, 7.0, 7.0, 7.0, 7.0, 7.0, 7.0, 7.0, 7.0),
    ]
    got = latest_revision(updates_df(spark, rows)).collect()
    assert len(got) == 1 and got[0]["pos"] == 1 and got[0]["op"] == 9.0 and got[0]["lo"] == 9.0


def test_edge_cases(spark):
    rows = [
        # one bucket only: nothing closes
        ("live", "perp", "ONE", 1, 0, T0, *[1.0] * 9),
        ("live", "perp", "ONE", 2, 0, T0 + 240, *[1.0] * 9),
        # candle exactly on a boundary starts the new bucket
        ("live", "perp", "B", 1, 0, T0 + 240, *[1.0] * 9),
        ("live", "perp", "B", 2, 0, T0 + 300, *[1.0] * 9),
        # zero low: log range is NULL for that minute
        ("live", "perp", "Z", 1, 0, T0, 1.0, 1.0, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("live", "perp", "Z", 2, 0, T0 + 300, *[1.0] * 9),
    ]
    bars = resample(settle(updates_df(spark, rows), width=1), ["5m"])
    closed = {(r["symbol"], r["timestamp"]) for r in closed_bars(bars).collect()}
    assert closed == {("B", T0), ("Z", T0)}
    complete = {(r["symbol"], r["timestamp"]) for r in drop_null_bars(closed_bars(bars)).collect()}
    assert complete == {("B", T0)}
    z = [r for r in bars.collect() if r["symbol"] == "Z" and r["timestamp"] == T0][0]
    assert z["ln_hi_lo_mean"] is None and z["lo"] == 0.0


def test_missing_middle_close_uses_own_open(spark):
    rows = [
        ("history", "perp", "M", 1, 0, T0, 10.0, 12.0, 9.0, 11.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("history", "perp", "M", 1, 1, T0 + 60, 11.0, 13.0, 10.0, None, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("history", "perp", "M", 1, 2, T0 + 120, 12.0, 14.0, 11.0, 13.0, None, 1.0, 1.0, 1.0, 1.0),
    ]
    bars = resample(latest_revision(updates_df(spark, rows)), ["5m"]).collect()
    b = bars[0]
    # differences: 11 - 10, NULL, 13 - 12 (previous close is NULL -> own open)
    assert b["cl_diff_std"] == 0.0
    assert b["twap"] == 12.0 and b["volume"] == 2.0 and b["cl"] == 13.0


def test_hourly_is_not_rolled_up_from_5m(spark):
    candles = settle(updates_df(spark, golden_rows()), width=3)
    bars = {(r["interval"], r["timestamp"]): r for r in resample(candles).collect()}
    assert bars[("1h", T0)]["cl_diff_std"] != pytest.approx(bars[("5m", T0)]["cl_diff_std"])
    assert bars[("1h", T0 + 3600)]["volume"] == 1.0
