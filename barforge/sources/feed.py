"""Decoding the landed feed: live JSON messages and history JSON arrays.

Each landed row is parsed once. The result carries every candle field as text
plus a ``reason`` column naming why the row cannot yield a candle update, so a
single pass feeds both the update log and the rejects table.

Reasons, first match wins:

``unparsable``
    Live: not JSON with a ``data`` object. History: not a JSON array.
``error_event``
    A live ``{"data": {"e": "error"}}`` message.
``missing_field``
    Symbol, candle object or one of the ten used fields is absent or JSON null.
``bad_number``
    Open time is not an integer, or a measure is not a finite number.

Live rows whose event is neither ``kline`` nor ``error`` are ignored: they are
neither updates nor rejects.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.numbers import finite, integer_long, written_double
from barforge.functions.once import evaluate_once
from barforge.functions.time import ms_to_seconds
from barforge.schemas import CANDLE_MEASURES

LIVE_JSON = "struct<data: struct<e: string, s: string, k: map<string, string>>>"
"""Live message shape. ``k`` is a map because its keys differ only by case
(``t``/``T``, ``v``/``V``, ``q``/``Q``), which a struct cannot tell apart."""

LIVE_KEYS = {
    "op": "o", "hi": "h", "lo": "l", "cl": "c", "volume": "v",
    "amount": "q", "trades": "n", "buy_volume": "V", "buy_amount": "Q",
}
"""Candle measure -> key inside a live message's ``k`` object."""

HISTORY_POSITIONS = {
    "op": 1, "hi": 2, "lo": 3, "cl": 4, "volume": 5,
    "amount": 7, "trades": 8, "buy_volume": 9, "buy_amount": 10,
}
"""Candle measure -> 0-based position in a history row. Position 0 is the open
time in ms; 6 (close time) and 11 (unused) are dropped."""


def strict_json(text: Column, schema: str) -> Column:
    """``text`` parsed as one JSON value: it is valid if ``v`` isn't NULL and ``end`` is 1.

    The parser alone accepts single quotes and bare ``NaN`` and ignores what follows the
    value. Wrapped into an object with a second field, a value with anything behind it
    (or an unbalanced bracket) loses that field, and one with a bare ``NaN`` is NULL.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped = F.concat(F.lit('{"v":'), text, F.lit(',"end":1}'))
    return F.from_json(wrapped, f"struct<v: {schema}, end: int>", options)


def one_json_value(text: Column) -> Column:
    """Whether ``text`` is a single JSON value.

    Text such as ``[1],"z":[2]`` fits into the object that :func:`strict_json` wraps it in; as
    the first item of an array it shows as more than one.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(",1]"))) == 2, F.lit(False))


def _surely_single(text: Column) -> Column:
    """Whether ``text``, if :func:`strict_json` can read it, must be a single value, told without parsing.

    A second value would need a colon, for its name, and a comma behind the first one. If that is
    an object, the comma follows its closing bracket, with or without white space between them.
    """
    behind = reduce(lambda a, b: a | b, [text.contains("}" + c) for c in ", \t\r\n"])
    return ~text.contains(":") | (text.startswith("{") & ~behind)


_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[ \t\r\n]*+[,\]}])"
)
"""The next number of a JSON text, and all before it; strings are passed over whole."""


def quote_numbers(text: Column) -> Column:
    """The JSON ``text`` with every number as a string.

    The parser turns a number into a double first, so that 1.50 would read 1.5. Text that isn't
    valid JSON doesn't become valid by this.
    """
    return F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')


def _any_null(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [c.isNull() for c in cols])


def _with_numbers(flat: DataFrame) -> DataFrame:
    """Add the typed open time ``t`` and ``n_<measure>`` doubles, computed once
    per row (behind a generator, so validity filters do not repeat them)."""
    read = flat.select(evaluate_once(F.struct(
        *[F.col(c) for c in flat.columns],
        integer_long(F.col("t_text")).alias("t"),
        *[written_double(F.col(m)).alias(f"n_{m}") for m in CANDLE_MEASURES],
    )))
    return read.withColumns({f"n_{m}": finite(F.col(f"n_{m}")) for m in CANDLE_MEASURES})


def _missing() -> Column:
    return _any_null([F.col("t_text"), *[F.col(m) for m in CANDLE_MEASURES]])


def _bad_number() -> Column:
    return _any_null([F.col("t"), *[F.col(f"n_{m}") for m in CANDLE_MEASURES]])


def _parsed(landed: DataFrame, schema: str, *keep: str, as_written: bool = False) -> DataFrame:
    """The columns ``keep`` and ``v``, the parsed value, NULL if the text is not one JSON value.

    With ``as_written``, numbers read as text keep their digits.
    """
    value = F.col("value")
    text = quote_numbers(value) if as_written else value
    single = F.when(_surely_single(value), True).otherwise(one_json_value(value))
    parsed = landed.select(*keep, evaluate_once(F.struct(strict_json(text, schema).alias("p"), single.alias("single"))))
    valid = F.when(F.col("single") & (F.col("p.end") == 1), F.col("p.v"))
    return parsed.select(*keep, evaluate_once(F.struct(valid.alias("v"))))


def classify_messages(messages: DataFrame, keep: tuple[str, ...] = (), as_written: bool = False) -> DataFrame:
    """Parse each live message once.

    Returns ``seq, market, event, symbol``, the open time ``t_text`` and the nine
    measures as text, their typed values ``t`` and ``n_<measure>``, ``is_candle``
    (event is exactly ``kline``), ``complete`` (the message says that its minute is
    over) and ``reason`` (NULL when the row is a valid update or an ignored event).
    ``keep`` names landed columns to carry along. ``as_written`` keeps the digits of JSON
    numbers in the text columns, which typed values don't need.
    """
    parsed = _parsed(messages, LIVE_JSON, "seq", "market", *keep, as_written=as_written)
    parsed = parsed.select("seq", "market", *keep, F.col("v.data").alias("data"))
    k = F.col("data.k")
    flat = parsed.select(
        "seq", "market", *keep,
        F.coalesce(k["x"] == "true", F.lit(False)).alias("complete"),
        F.col("data").isNotNull().alias("has_data"),
        F.col("data.e").alias("event"),
        F.col("data.s").alias("symbol"),
        k.isNotNull().alias("has_k"),
        k["t"].alias("t_text"),
        *[k[key].alias(m) for m, key in LIVE_KEYS.items()],
    )
    typed = _with_numbers(flat)
    event = F.col("event")
    reason = (
        F.when(~F.col("has_data"), "unparsable")
        .when(event == "error", "error_event")
        .when(event.isNull() | (event != "kline"), None)
        .when(F.col("symbol").isNull() | ~F.col("has_k") | _missing(), "missing_field")
        .when(_bad_number(), "bad_number")
    )
    return typed.select(
        "seq", "market", *keep, "event", "symbol", "complete", "t_text", *CANDLE_MEASURES, "t",
        *[f"n_{m}" for m in CANDLE_MEASURES],
        (F.col("has_data") & (event == "kline")).alias("is_candle"),
        reason.alias("reason"),
    )


def classify_history(history: DataFrame, keep: tuple[str, ...] = (), as_written: bool = False) -> DataFrame:
    """Parse each history row once; same output shape as :func:`classify_messages`,
    plus ``pos``. ``is_candle`` is true when the value is a JSON array."""
    landed = ("seq", "pos", "market", "symbol", *keep)
    parsed = _parsed(history, "array<string>", *landed, as_written=as_written).withColumnRenamed("v", "a")

    def at(i: int) -> Column:
        return F.try_element_at(F.col("a"), F.lit(i + 1))

    flat = parsed.select(
        "seq", "pos", "market", "symbol", *keep,
        F.col("a").isNotNull().alias("is_candle"),
        at(0).alias("t_text"),
        *[at(p).alias(m) for m, p in HISTORY_POSITIONS.items()],
    )
    typed = _with_numbers(flat)
    reason = (
        F.when(~F.col("is_candle"), "unparsable")
        .when(_missing(), "missing_field")
        .when(_bad_number(), "bad_number")
    )
    return typed.withColumn("reason", reason)


def decode_updates(messages: DataFrame) -> DataFrame:
    """Every live ``kline`` message with its symbol and candle fields as text, as written."""
    c = classify_messages(messages, as_written=True).where("is_candle")
    return c.select("seq", "market", "symbol", "t", *CANDLE_MEASURES)


def decode_history(history: DataFrame) -> DataFrame:
    """Every history row that is a JSON array, with its positions named, as text, as written."""
    c = classify_history(history, as_written=True).where("is_candle")
    return c.select("seq", "pos", "market", "symbol", "t", *CANDLE_MEASURES)


def filter_candle_events(messages: DataFrame) -> DataFrame:
    """Live candle events only; every other event type is silently ignored."""
    parsed = _parsed(messages, "struct<data: struct<e: string, s: string>>", "seq", "market")
    return parsed.where(F.col("v.data.e") == "kline").select("seq", "market", F.col("v.data.s").alias("symbol"))


def _typed(classified: DataFrame, source: str, pos: Column, *extra: str | Column) -> DataFrame:
    return classified.select(
        F.lit(source).alias("source"), "market", "symbol", "seq", pos.alias("pos"),
        ms_to_seconds(F.col("t")).alias("timestamp"),
        *[F.col(f"n_{m}").alias(m) for m in CANDLE_MEASURES],
        *extra,
    )


def cast_candles(messages: DataFrame | None, history: DataFrame | None) -> DataFrame:
    """Typed rows of the given logs: open time in whole seconds and nine doubles.

    Keeps rows with unreadable measures (as NULLs) and repeats; drops rows without
    a readable open time.
    """
    parts = []
    if messages is not None:
        parts.append(_typed(classify_messages(messages).where("is_candle"), "live", F.lit(0).cast("long")))
    if history is not None:
        parts.append(_typed(classify_history(history).where("is_candle"), "history", F.col("pos")))
    return reduce(DataFrame.unionByName, parts).where(F.col("timestamp").isNotNull())


def live_updates(messages: DataFrame) -> DataFrame:
    """Valid live candle updates: no reject reason, every field present and finite."""
    c = classify_messages(messages).where(F.col("is_candle") & F.col("reason").isNull())
    return _typed(c, "live", F.lit(0).cast("long"))


def history_updates(history: DataFrame) -> DataFrame:
    """Valid history updates, with their position inside the fetch."""
    c = classify_history(history).where(F.col("is_candle") & F.col("reason").isNull())
    return _typed(c, "history", F.col("pos"))


def union_updates(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Bag union of the valid updates of both logs on one delivery clock."""
    return live_updates(messages).unionByName(history_updates(history))


def dated_updates(messages: DataFrame, history: DataFrame) -> DataFrame:
    """The rows of :func:`union_updates` with ``landed_at`` and ``final``.

    An update is final if its minute was over when it was made: a live message says so
    itself, a history row was fetched at or after the minute's end.
    """
    live = classify_messages(messages, ("received_at",)).where(F.col("is_candle") & F.col("reason").isNull())
    fetched = classify_history(history, ("fetched_at",)).where(F.col("is_candle") & F.col("reason").isNull())
    over = F.unix_seconds("fetched_at") >= ms_to_seconds(F.col("t")) + 60
    return _typed(
        live, "live", F.lit(0).cast("long"), F.col("received_at").alias("landed_at"), F.col("complete").alias("final")
    ).unionByName(_typed(fetched, "history", F.col("pos"), F.col("fetched_at").alias("landed_at"), over.alias("final")))


def feed_errors(messages: DataFrame | None, history: DataFrame | None) -> DataFrame:
    """Rejects table: one row per landed row that cannot yield a candle update."""
    parts = []
    if messages is not None:
        parts.append(
            classify_messages(messages).where(F.col("reason").isNotNull()).select(
                F.lit("live").alias("source"), "seq", F.lit(0).cast("long").alias("pos"),
                "market", "reason",
            )
        )
    if history is not None:
        parts.append(
            classify_history(history).where(F.col("reason").isNotNull()).select(
                F.lit("history").alias("source"), "seq", "pos", "market", "reason",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def fail_on_rejects(rejects: DataFrame) -> None:
    """Strict mode: raise on the first rejected row, naming it."""
    first = rejects.limit(1).collect()
    if first:
        r = first[0]
        raise ValueError(
            f"rejected {r['source']} row seq={r['seq']} pos={r['pos']}: {r['reason']}"
        )


def typed_log(messages: DataFrame | None, history: DataFrame | None, dated: bool = False) -> DataFrame:
    """Both logs decoded once into one typed table with a ``reason`` column.

    Holds every candle message and history row (valid or not) and every reject;
    ignored event types are left out. :func:`rejects_of` and :func:`updates_of`
    split it, so a job that needs both reads the JSON only once. With ``dated``,
    ``landed_at`` tells when a row arrived.
    """
    parts = []
    if messages is not None:
        c = classify_messages(messages, ("received_at",) if dated else ())
        c = c.where(F.col("is_candle") | F.col("reason").isNotNull())
        landed = [F.col("received_at").alias("landed_at")] if dated else []
        parts.append(_typed(c, "live", F.lit(0).cast("long"), "reason", *landed))
    if history is not None:
        c = classify_history(history, ("fetched_at",) if dated else ())
        landed = [F.col("fetched_at").alias("landed_at")] if dated else []
        parts.append(_typed(c, "history", F.col("pos"), "reason", *landed))
    return reduce(DataFrame.unionByName, parts)


def rejects_of(typed: DataFrame) -> DataFrame:
    """The rejects table of a :func:`typed_log`."""
    return typed.where(F.col("reason").isNotNull()).select("source", "seq", "pos", "market", "reason")


def updates_of(typed: DataFrame) -> DataFrame:
    """The valid updates of a :func:`typed_log`."""
    return typed.where(F.col("reason").isNull()).select(
        "source", "market", "symbol", "seq", "pos", "timestamp", *CANDLE_MEASURES
    )
