"""Decoding made-up landed rows, including broken ones."""

from barforge import schemas
from barforge.operators.universe import configured_intervals, select_symbols, symbol_universe
from barforge.sources import feed

KLINE = (
    '{"data": {"e": "kline", "s": "AAAUSDT", "k": {"t": 1704067200000, "o": "100", "h": "104", '
    '"l": "98", "c": "102", "v": "4", "T": 1704067259999, "q": "408", "n": 3, "V": "2", "Q": "204", "B": "0"}}}'
)


def messages(spark, values):
    return spark.createDataFrame(
        [(i + 1, "perp", None, v) for i, v in enumerate(values)], schemas.MESSAGES
    )


def test_live_reasons(spark):
    # made-up messages: valid, error event, other event, truncated, missing and bad fields
    values = [
        KLINE,
        '{"data": {"e": "error", "m": "stream closed"}}',
        '{"data": {"e": "aggTrade", "s": "AAAUSDT"}}',
        '{"data": {"e": "kline", "s": "AAA',
        KLINE.replace('"o": "100"', '"o": null'),
        KLINE.replace('"c": "102"', '"c": "NaN"'),
        KLINE.replace('"v": "4"', '"v": ""'),
        KLINE.replace('"t": 1704067200000', '"t": "x"'),
        '{"nodata": 1}',
    ]
    m = messages(spark, values)
    reasons = {r["seq"]: r["reason"] for r in feed.feed_errors(m, None).collect()}
    assert reasons == {
        2: "error_event", 4: "unparsable", 5: "missing_field", 6: "bad_number",
        7: "bad_number", 8: "bad_number", 9: "unparsable",
    }
    ups = feed.live_updates(m).collect()
    assert len(ups) == 1
    u = ups[0]
    assert (u["timestamp"], u["op"], u["buy_volume"], u["buy_amount"], u["trades"]) == (1704067200, 100.0, 2.0, 204.0, 3.0)
    decoded = feed.decode_updates(m).collect()
    assert len(decoded) == 5  # every parsed kline, readable or not
    assert {r["seq"] for r in feed.filter_candle_events(m).collect()} == {1, 5, 6, 7, 8}


def test_history_reasons(spark):
    # made-up history rows: valid, null element, short array, truncated, empty text
    rows = [
        '[1704067200000, "100", "104", "98", "102", "4", 1704067259999, "408", 3, "2", "204", "0"]',
        '[1704067260000, "100", null, "98", "102", "4", 1704067319999, "408", 3, "2", "204", "0"]',
        '[1704067320000, "100"]',
        '[1704067380000, "100", "104"',
        '[1704067440000, "100", "104", "98", "102", "", 1704067499999, "408", 3, "2", "204", "0"]',
    ]
    h = spark.createDataFrame([(7, i, "spot", "AAAUSDT", None, v) for i, v in enumerate(rows)], schemas.HISTORY)
    reasons = {r["pos"]: r["reason"] for r in feed.feed_errors(None, h).collect()}
    assert reasons == {1: "missing_field", 2: "missing_field", 3: "unparsable", 4: "bad_number"}
    cast = {r["pos"]: r for r in feed.cast_candles(None, h).collect()}
    assert set(cast) == {0, 1, 2, 4} and cast[1]["hi"] is None and cast[4]["volume"] is None
    assert [r["pos"] for r in feed.history_updates(h).collect()] == [0]


def test_universe_trims_and_dedupes(spark):
    cfg = spark.createDataFrame(
        [("perp", " AAA, ,BBB ,AAA,,", "5m, 1h,", "USDT"), ("spot", "aaa", "1h", "USDT")], schemas.FEED_CONFIG
    )
    u = {(r["market"], r["asset"]): (r["symbol"], r["channel"]) for r in symbol_universe(cfg).collect()}
    assert u == {
        ("perp", "AAA"): ("AAAUSDT", "aaausdt@kline_1m"),
        ("perp", "BBB"): ("BBBUSDT", "bbbusdt@kline_1m"),
        ("spot", "aaa"): ("aaaUSDT", "aaausdt@kline_1m"),
    }
    iv = {(r["market"], r["interval"], r["interval_sec"]) for r in configured_intervals(cfg).collect()}
    assert iv == {("perp", "5m", 300), ("perp", "1h", 3600), ("spot", "1h", 3600)}
    rows = spark.createDataFrame(
        [("perp", "AAAUSDT", 1), ("perp", "aaaUSDT", 2), ("spot", "aaaUSDT", 3), ("perp", "CCCUSDT", 4)],
        "market string, symbol string, n int",
    )
    assert sorted(r["n"] for r in select_symbols(rows, cfg).collect()) == [1, 3]


def test_strict_mode_fails_on_first_reject(spark):
    import pytest

    # made-up history row with an unreadable volume
    bad = '[1704067200000, "100", "104", "98", "102", "x", 1704067259999, "408", 3, "2", "204", "0"]'
    h = spark.createDataFrame([(3, 0, "perp", "AAAUSDT", None, bad)], schemas.HISTORY)
    with pytest.raises(ValueError, match="bad_number"):
        feed.fail_on_rejects(feed.feed_errors(None, h))
    feed.fail_on_rejects(feed.feed_errors(None, h.limit(0)))


def test_numbers_are_decoded_as_written(spark):
    # made-up rows: numbers with end zeros and exponents, and text that looks like numbers
    live = KLINE.replace('"o": "100"', '"o": 1.50').replace('"h": "104"', '"h":1e3').replace("AAAUSDT", 'A\\": 1.0, B')
    r = feed.decode_updates(messages(spark, [live])).first()
    assert (r["op"], r["hi"], r["lo"], r["trades"], r["symbol"], r["t"]) == (
        "1.50", "1e3", "98", "3", 'A": 1.0, B', 1704067200000)
    rows = ['[60000, 1.50, -0.0, "[7, 8]", 12345678901234567890.10 ]', "[01, 2]", "[1., 2]", "[1.5.5]", "[tru1]", "[- 1]"]
    h = spark.createDataFrame([(7, i, "spot", "A", None, v) for i, v in enumerate(rows)], schemas.HISTORY)
    found = feed.decode_history(h).collect()
    assert [(r["pos"], r["t"], r["op"], r["hi"], r["lo"], r["cl"]) for r in found] == [
        (0, 60000, "1.50", "-0.0", "[7, 8]", "12345678901234567890.10")]


def test_long_texts_are_quoted_in_one_pass(spark):
    # made-up text: a string of a million signs that need care, then a number
    text = '["' + '\\"1,' * 250_000 + '", 2.0]'
    df = spark.createDataFrame([(text,), ("[1" * 300_000,)], "value string")
    first, second = [r[0] for r in df.select(feed.quote_numbers(df.value)).collect()]
    assert first == text[:-4] + '"2.0"]' and second == "[1" * 300_000
