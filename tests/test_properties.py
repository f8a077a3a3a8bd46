"""Laws of the settling and bar operators on generated and real inputs."""

import duckdb
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from barforge import schemas
from barforge.operators.bars import resample_multi
from barforge.operators.updates import drop_late, latest_revision, settle
from barforge.plans import candles
from barforge.plans.expected_sql import QUERY_SQL
from tests.sql_compare import compare

T0 = 1704067200

update = st.tuples(
    st.sampled_from(["AUSDT", "BUSDT"]),
    st.integers(0, 12),            # seq
    st.integers(0, 2),             # pos
    st.integers(0, 130),           # minute
    st.integers(1, 9),             # price step
    st.booleans(),                 # zero low
)


def to_rows(items):
    rows = []
    for sym, seq, pos, minute, px, zero_low in items:
        p = float(px)
        lo = 0.0 if zero_low else p - 0.5
        rows.append(("history", "perp", sym, seq, pos, T0 + 60 * minute, p, p + 1, lo, p + 0.25, 1.0, p, 2.0, 0.5, p / 2))
    # (seq, pos) identifies an update
    return list({(r[3], r[4], r[2]): r for r in rows}.values())


def duck_updates(rows):
    con = duckdb.connect()
    con.register("generated", pd.DataFrame(rows, columns=schemas.UPDATE_COLUMNS))
    con.execute("CREATE VIEW updates_in AS SELECT * FROM generated")
    for t, cols in (("candle_messages", "seq BIGINT, market VARCHAR, received_at TIMESTAMP, value VARCHAR"),
                    ("candle_history", "seq BIGINT, pos BIGINT, market VARCHAR, symbol VARCHAR, fetched_at TIMESTAMP, value VARCHAR"),
                    ("feed_config", "market VARCHAR, assets VARCHAR, intervals VARCHAR, quote VARCHAR")):
        con.execute(f"CREATE TABLE {t} ({cols})")
    return con


@settings(max_examples=6, deadline=None)
@given(st.lists(update, min_size=1, max_size=40))
def test_generated_logs_match_sql(spark, items):
    rows = to_rows(items)
    df = spark.createDataFrame(rows, schemas.UPDATES)
    con = duck_updates(rows)
    for name, got in (
        ("drop_late", drop_late(df, 5)),
        ("latest_revision", latest_revision(drop_late(df, 3)).select(
            "market", "symbol", "timestamp", "seq", "pos", *schemas.CANDLE_MEASURES)),
        ("resample_multi", resample_multi(settle(df, 7))),
    ):
        sql = QUERY_SQL[name].replace("FROM updates)", "FROM updates_in)")
        want = con.execute(sql).df()
        problems = compare(got.toPandas(), want)
        assert not problems, (name, problems)


def test_partition_count_changes_nothing(spark, data_root):
    data = f"{data_root}/sf0.001"
    first = candles.resample_multi(spark, data).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        again = candles.resample_multi(spark, data).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert not compare(first, again)


def test_five_minute_volumes_add_up_to_the_hour(spark, data_root):
    bars = candles.resample_multi(spark, f"{data_root}/sf0.01").toPandas()
    five = bars[bars.interval == "5m"].copy()
    five["hour"] = five.timestamp - five.timestamp % 3600
    per_hour = five.groupby(["market", "symbol", "hour"]).agg(volume=("volume", "sum"), n=("volume", "size"))
    hours = bars[bars.interval == "1h"].set_index(["market", "symbol", "timestamp"])
    checked = 0
    for (market, symbol, hour), r in per_hour[per_hour.n == 12].iterrows():
        if (market, symbol, hour) in hours.index:
            assert abs(hours.loc[(market, symbol, hour), "volume"] - r.volume) <= 1e-6 * max(1.0, r.volume)
            checked += 1
    assert checked > 0


def test_session_time_zone_changes_nothing(spark, data_root):
    from barforge.plans import derived
    from barforge.plans.expected_sql import QUERY_SQL
    from tests.sql_compare import duck

    data = f"{data_root}/sf0.001"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = derived.events_hourly_bars(spark, data).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert not compare(got, duck(data, QUERY_SQL["events_hourly_bars"]))
