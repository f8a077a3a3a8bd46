"""Physical plan shape of the hot operators."""

from barforge import schemas
from barforge.operators.bars import resample
from barforge.operators.updates import latest_revision
from tests.golden import golden_rows


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_resample_uses_one_shuffle_and_no_python(spark):
    candles = latest_revision(spark.createDataFrame(golden_rows(), schemas.UPDATES))
    plan = physical(resample(candles))
    # one exchange for the candles and one for the multi-interval bars
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_bars_share_one_exchange_across_intervals(spark):
    cached = spark.createDataFrame(
        [("perp", "X", 60 * i, 1.0, 2.0, 0.5, 1.5, 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(10)],
        "market string, symbol string, timestamp long, op double, hi double, lo double, cl double, "
        "volume double, amount double, trades double, buy_volume double, buy_amount double",
    )
    plan = physical(resample(cached, ["5m", "15m", "1h"]))
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_cursor_scans_read_only_key_columns(spark, data_root):
    from barforge.plans import store_jobs

    plan = physical(store_jobs.last_timestamps(spark, f"{data_root}/sf0.001"))
    bar_scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "bars_" in line]
    assert len(bar_scans) == 2
    for line in bar_scans:
        assert "ReadSchema: struct<timestamp:bigint,symbol:string,market:string>" in line, line


def test_late_drop_runs_without_python(spark):
    from barforge.operators.updates import drop_late

    plan = physical(drop_late(spark.createDataFrame(golden_rows(), schemas.UPDATES), 2))
    assert "Python" not in plan and "Window" in plan
