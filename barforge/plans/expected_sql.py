"""DuckDB statements that state what each query returns, written independently
of the Spark plans (plain windows over whole series, no blocking or structs).

Tables are expected as views under their own names (``candle_messages``,
``candle_history``, ``bars_5m``, ``bars_1h``, ``feed_config``, ``monitors``,
``pings``, ``events``, ``lineitem``). The tests run both sides and compare.
"""

FIN = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END"
INT = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"
MEASURES = ["op", "hi", "lo", "cl", "volume", "amount", "trades", "buy_volume", "buy_amount"]
LIVE_KEYS = dict(op="o", hi="h", lo="l", cl="c", volume="v", amount="q", trades="n", buy_volume="V", buy_amount="Q")
HIST_POS = dict(op=1, hi=2, lo=3, cl=4, volume=5, amount=7, trades=8, buy_volume=9, buy_amount=10)
BAR = ["op", "hi", "lo", "cl", "volume", "amount", "trades", "buy_volume", "buy_amount", "twap", "twap_5m",
       "cl_std", "cl_diff_std", "hi_twap", "lo_twap", "hi_op_max", "lo_op_min", "ln_hi_lo_mean", "ln_hi_lo_sqr_mean"]


def fin(x):
    return FIN.format(x=x)


def integer(x):
    return INT.format(x=x)


def _missing(cols):
    return " OR ".join(f"{c} IS NULL" for c in cols)


def _bad(cols):
    return " OR ".join([f"({integer('t_text')}) IS NULL", *[f"({fin(c)}) IS NULL" for c in cols]])


UNIVERSE = """universe AS (
  SELECT DISTINCT market, asset, asset || quote AS symbol, lower(asset || quote) || '@kline_1m' AS channel
  FROM (SELECT market, quote, regexp_replace(unnest(string_split(assets, ',')), '^\\s+|\\s+$', '', 'g') AS asset FROM feed_config)
  WHERE asset <> ''
),
cfg_intervals AS (
  SELECT DISTINCT market, iv AS interval FROM (
    SELECT market, regexp_replace(unnest(string_split(intervals, ',')), '^\\s+|\\s+$', '', 'g') AS iv FROM feed_config)
  WHERE iv <> ''
),
"""

DECODE = f"""
live_flat AS (
  SELECT seq, market,
    coalesce(json_type(j, '$.data') = 'OBJECT', false) AS has_data,
    json_extract_string(j, '$.data.e') AS event,
    json_extract_string(j, '$.data.s') AS symbol,
    coalesce(json_type(j, '$.data.k') = 'OBJECT', false) AS has_k,
    json_extract_string(j, '$.data.k.t') AS t_text,
    {", ".join(f"json_extract_string(j, '$.data.k.{k}') AS {m}" for m, k in LIVE_KEYS.items())}
  FROM (SELECT seq, market, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM candle_messages)
),
live_c AS (
  SELECT *, has_data AND event = 'kline' AS is_candle,
    CASE WHEN NOT has_data THEN 'unparsable'
         WHEN event = 'error' THEN 'error_event'
         WHEN event IS NULL OR event <> 'kline' THEN NULL
         WHEN symbol IS NULL OR NOT has_k OR {_missing(["t_text", *MEASURES])} THEN 'missing_field'
         WHEN {_bad(MEASURES)} THEN 'bad_number' END AS reason
  FROM live_flat
),
hist_flat AS (
  SELECT seq, pos, market, symbol, a IS NOT NULL AS is_candle,
    json_extract_string(a, '$[0]') AS t_text,
    {", ".join(f"json_extract_string(a, '$[{p}]') AS {m}" for m, p in HIST_POS.items())}
  FROM (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY' THEN value::JSON END AS a FROM candle_history)
),
hist_c AS (
  SELECT *, CASE WHEN NOT is_candle THEN 'unparsable'
                 WHEN {_missing(["t_text", *MEASURES])} THEN 'missing_field'
                 WHEN {_bad(MEASURES)} THEN 'bad_number' END AS reason
  FROM hist_flat
),
typed AS (
  SELECT 'live' AS source, market, symbol, seq, 0::BIGINT AS pos,
         floor(({integer('t_text')}) / 1000.0)::BIGINT AS timestamp,
         {", ".join(f"{fin(m)} AS {m}" for m in MEASURES)}, reason
  FROM live_c WHERE is_candle
  UNION ALL
  SELECT 'history', market, symbol, seq, pos,
         floor(({integer('t_text')}) / 1000.0)::BIGINT,
         {", ".join(f"{fin(m)}" for m in MEASURES)}, reason
  FROM hist_c WHERE is_candle
),
updates AS (SELECT * EXCLUDE (reason) FROM typed WHERE reason IS NULL),
kept AS (
  SELECT * EXCLUDE (prior) FROM (
    SELECT *, max(timestamp) OVER (PARTITION BY market, symbol ORDER BY seq
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM {{updates}})
  WHERE prior IS NULL OR timestamp >= prior
),
candles AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY market, symbol, timestamp ORDER BY seq DESC, pos DESC) AS rn
    FROM kept) WHERE rn = 1
)
"""


def bmod(x, n):
    return f"({x} - ((({x}) % {n}) + {n}) % {n})"


def bars_sql(name: str, n: int, source: str = "candles") -> str:
    """Every bar of one interval over ``source`` as a SELECT."""
    twap5 = "t5.twap_5m" if n > 300 else "NULL::DOUBLE"
    join5 = (
        f"""LEFT JOIN (
      SELECT market, symbol, {bmod('slot', n)} AS bucket, avg(scl) AS twap_5m FROM (
        SELECT market, symbol, slot, last(cl ORDER BY timestamp) AS scl
        FROM (SELECT *, {bmod('timestamp', 300)} AS slot FROM {source}) GROUP BY ALL) GROUP BY ALL
    ) t5 USING (market, symbol, bucket)""" if n > 300 else ""
    )
    return f"""
  SELECT b.market, b.symbol, '{name}' AS interval, b.bucket AS timestamp,
    op, hi, lo, cl, volume, amount, trades, buy_volume, buy_amount, twap, {twap5} AS twap_5m,
    cl_std, cl_diff_std, hi_twap, lo_twap, hi_op_max, lo_op_min, ln_hi_lo_mean, ln_hi_lo_sqr_mean
  FROM (
    SELECT market, symbol, bucket,
      first(op ORDER BY timestamp) AS op, max(hi) AS hi, min(lo) AS lo, last(cl ORDER BY timestamp) AS cl,
      coalesce(sum(volume), 0)::DOUBLE AS volume, coalesce(sum(amount), 0)::DOUBLE AS amount,
      coalesce(sum(trades), 0)::DOUBLE AS trades, coalesce(sum(buy_volume), 0)::DOUBLE AS buy_volume,
      coalesce(sum(buy_amount), 0)::DOUBLE AS buy_amount, avg(cl) AS twap,
      coalesce(stddev_samp(cl), 0) AS cl_std, coalesce(stddev_samp(d), 0) AS cl_diff_std,
      avg(hi) AS hi_twap, avg(lo) AS lo_twap, avg(hi - op) AS hi_op_max, avg(lo - op) AS lo_op_min,
      avg(lr) AS ln_hi_lo_mean, avg(lr * lr) AS ln_hi_lo_sqr_mean
    FROM (
      SELECT *, cl - coalesce(lag(cl) OVER w, op) AS d,
        CASE WHEN hi <> 0 AND lo <> 0 AND hi / lo > 0 THEN ln(hi / lo) END AS lr
      FROM (SELECT *, {bmod('timestamp', n)} AS bucket FROM {source})
      WINDOW w AS (PARTITION BY market, symbol, bucket ORDER BY timestamp)
    ) GROUP BY market, symbol, bucket
  ) b {join5}"""


def multi_sql(source: str = "candles", names=(("5m", 300), ("1h", 3600))) -> str:
    parts = " UNION ALL ".join(f"({bars_sql(k, v, source)})" for k, v in names)
    complete = " AND ".join(f"{m} IS NOT NULL" for m in BAR if m != "twap_5m")
    return f"""SELECT * FROM (
  SELECT *, max(timestamp) OVER (PARTITION BY market, symbol, interval) AS newest FROM ({parts})
) WHERE timestamp < newest AND {complete} AND (twap_5m IS NOT NULL OR interval = '5m')"""


def with_decode(body: str, updates: str = "updates", pre: str = "") -> str:
    """Decode chain (plus ``pre`` CTEs first) followed by ``body``."""
    return "WITH " + UNIVERSE + pre + DECODE.replace("{updates}", updates) + "\n" + body


BAR_COLS = ", ".join(BAR)
CANDLE_COLS = ", ".join(MEASURES)


def _bar_measure(m: str, names=(("5m", 300), ("1h", 3600))) -> str:
    parts = " UNION ALL ".join(f"({bars_sql(k, v)})" for k, v in names)
    return with_decode(f"SELECT market, symbol, interval, timestamp, {m} FROM ({parts})")


STORED = f"""stored AS (
  SELECT market, '5m' AS interval, symbol, timestamp, {", ".join(m if m != "twap_5m" else "NULL::DOUBLE AS twap_5m" for m in BAR)} FROM bars_5m
  UNION ALL
  SELECT market, '1h', symbol, timestamp, {BAR_COLS} FROM bars_1h
)"""

CURSORS = """cursors AS (
  SELECT s.market, i.interval, s.symbol, coalesce(l.last_timestamp, 0) AS last_timestamp
  FROM (SELECT DISTINCT market, symbol FROM universe) s
  JOIN cfg_intervals i USING (market)
  LEFT JOIN (SELECT market, interval, symbol, max(timestamp) AS last_timestamp FROM stored GROUP BY ALL) l
    USING (market, interval, symbol)
),
resume AS (
  SELECT s.market, s.symbol, (coalesce(min(c.last_timestamp), 0) + 1) * 1000 AS resume_ms
  FROM (SELECT DISTINCT market, symbol FROM universe) s LEFT JOIN cursors c USING (market, symbol)
  GROUP BY ALL
)"""


HISTORY_BACKFILL = with_decode(
    f"""SELECT market, interval, symbol, timestamp, {BAR_COLS} FROM ({multi_sql()})
WHERE (market, interval) IN (SELECT market, interval FROM cfg_intervals)""",
    updates="(SELECT * FROM updates WHERE source = 'history' AND (market, symbol) IN (SELECT market, symbol FROM universe))",
)

BACKFILL_HANDOVER = with_decode(
    f"""SELECT market, interval, symbol, timestamp, {BAR_COLS} FROM ({multi_sql()})
WHERE (market, interval) IN (SELECT market, interval FROM cfg_intervals)""",
    updates="(SELECT * FROM updates WHERE (market, symbol) IN (SELECT market, symbol FROM universe))",
)

INCREMENTAL_RESUME = with_decode(
    f"""
SELECT b.market, b.interval, b.symbol, b.timestamp, {", ".join("b." + m for m in BAR)} FROM ({multi_sql()}) b
JOIN cursors c USING (market, interval, symbol)
WHERE b.timestamp > c.last_timestamp""",
    updates="""(SELECT u.* FROM updates u JOIN resume r USING (market, symbol)
      WHERE u.source = 'history' AND u.timestamp * 1000 >= r.resume_ms)""",
    pre=f"{STORED},\n{CURSORS},\n",
)

SETTLE_CANDLES = with_decode(
    f"SELECT market, symbol, timestamp, {CANDLE_COLS} FROM candles",
    updates="(SELECT * FROM updates WHERE (market, symbol) IN (SELECT market, symbol FROM universe))",
)

EVENTS_HOURLY_BARS = f"""WITH ev AS (
  SELECT 'perp' AS market, upper(event_type) || 'USDT' AS symbol,
    1704067200 + 60 * floor((epoch(ts) - 1704067200) / 3600)::BIGINT AS timestamp,
    100 + floor(value * 4) / 4 AS price, (1 + user_id % 10)::DOUBLE AS qty, event_id % 2 = 0 AS buy,
    event_id, ts, user_id, value
  FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL AND user_id IS NOT NULL AND value IS NOT NULL
),
candles AS (
  SELECT market, symbol, timestamp,
    first(price ORDER BY event_id, ts, user_id, value) AS op, max(price) AS hi, min(price) AS lo,
    last(price ORDER BY event_id, ts, user_id, value) AS cl, sum(qty) AS volume, sum(price * qty) AS amount,
    count(*)::DOUBLE AS trades, coalesce(sum(qty) FILTER (WHERE buy), 0) AS buy_volume,
    coalesce(sum(price * qty) FILTER (WHERE buy), 0) AS buy_amount
  FROM ev GROUP BY ALL
)
SELECT market, symbol, timestamp, {BAR_COLS} FROM ({multi_sql(names=(("1h", 3600),))})"""

LINEITEM_CANDLE_BARS = f"""WITH li AS (
  SELECT 'perp' AS market, l_suppkey::VARCHAR AS symbol,
    60 * floor(epoch(l_shipdate) / 86400)::BIGINT AS timestamp,
    l_extendedprice::DOUBLE AS price, l_quantity::DOUBLE AS qty, l_orderkey, l_linenumber, l_partkey
  FROM lineitem WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND l_extendedprice IS NOT NULL AND l_quantity IS NOT NULL
),
candles AS (
  SELECT market, symbol, timestamp,
    first(price ORDER BY l_orderkey, l_linenumber, l_partkey, price, qty) AS op, max(price) AS hi, min(price) AS lo,
    last(price ORDER BY l_orderkey, l_linenumber, l_partkey, price, qty) AS cl, sum(qty) AS volume,
    sum(price * qty) AS amount, count(*)::DOUBLE AS trades, 0::DOUBLE AS buy_volume, 0::DOUBLE AS buy_amount
  FROM li GROUP BY ALL
)
SELECT market, symbol, interval, timestamp, {BAR_COLS} FROM ({multi_sql()})"""

QUERY_SQL = {
    "decode_updates": with_decode(
        f"SELECT seq, market, symbol, {integer('t_text')} AS t, {CANDLE_COLS} FROM live_c WHERE is_candle"),
    "decode_history": with_decode(
        f"SELECT seq, pos, market, symbol, {integer('t_text')} AS t, {CANDLE_COLS} FROM hist_c WHERE is_candle"),
    "filter_candle_events": with_decode("SELECT seq, market, symbol FROM live_c WHERE is_candle"),
    "feed_errors": with_decode(
        "SELECT 'live' AS source, seq, 0::BIGINT AS pos, market, reason FROM live_c WHERE reason IS NOT NULL "
        "UNION ALL SELECT 'history', seq, pos, market, reason FROM hist_c WHERE reason IS NOT NULL"),
    "cast_candles": with_decode(
        f"SELECT source, market, symbol, seq, pos, timestamp, {CANDLE_COLS} FROM typed WHERE timestamp IS NOT NULL"),
    "union_updates": with_decode(f"SELECT source, market, symbol, seq, pos, timestamp, {CANDLE_COLS} FROM updates"),
    "select_symbols": with_decode(
        f"SELECT source, market, symbol, seq, pos, timestamp, {CANDLE_COLS} FROM updates "
        "WHERE (market, symbol) IN (SELECT market, symbol FROM universe)"),
    "drop_late": with_decode(f"SELECT source, market, symbol, seq, pos, timestamp, {CANDLE_COLS} FROM kept"),
    "latest_revision": with_decode(f"SELECT market, symbol, timestamp, seq, pos, {CANDLE_COLS} FROM candles"),
    "order_series": with_decode(
        "SELECT market, symbol, timestamp, row_number() OVER (PARTITION BY market, symbol ORDER BY timestamp) AS n FROM candles"),
    "time_bucket": with_decode(
        f"SELECT market, symbol, timestamp, '5m' AS interval, {bmod('timestamp', 300)} AS bucket FROM candles "
        f"UNION ALL SELECT market, symbol, timestamp, '1h', {bmod('timestamp', 3600)} FROM candles"),
    "open_excursions": with_decode("SELECT market, symbol, timestamp, hi - op AS hi_op, lo - op AS lo_op FROM candles"),
    "log_range": with_decode(
        "SELECT market, symbol, timestamp, lr AS ln_hi_lo, lr * lr AS ln_hi_lo_sqr FROM "
        "(SELECT *, CASE WHEN hi <> 0 AND lo <> 0 AND hi / lo > 0 THEN ln(hi / lo) END AS lr FROM candles)"),
    "close_diff": with_decode(" UNION ALL ".join(
        f"SELECT market, symbol, '{k}' AS interval, timestamp, cl - coalesce(lag(cl) OVER "
        f"(PARTITION BY market, symbol, {bmod('timestamp', v)} ORDER BY timestamp), op) AS cl_diff FROM candles"
        for k, v in (("5m", 300), ("1h", 3600)))),
    "slot_close": with_decode(
        f"SELECT market, symbol, timestamp, {bmod('timestamp', 300)} AS slot, "
        f"timestamp = max(timestamp) OVER (PARTITION BY market, symbol, {bmod('timestamp', 300)}) AS is_slot_close FROM candles"),
    "resample_bars": with_decode(f"SELECT market, symbol, timestamp, {BAR_COLS} FROM ({bars_sql('1h', 3600)})"),
    "closed_bars": with_decode(
        "SELECT market, symbol, interval, timestamp FROM (SELECT *, max(timestamp) OVER (PARTITION BY market, symbol, interval) AS newest FROM ("
        + " UNION ALL ".join(f"({bars_sql(k, v)})" for k, v in (("5m", 300), ("1h", 3600))) + ")) WHERE timestamp < newest"),
    "drop_null_bars": with_decode(
        "SELECT market, symbol, interval, timestamp FROM (" + multi_sql(
            "(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY market, symbol, timestamp "
            "ORDER BY seq DESC, pos DESC) AS rn FROM typed WHERE source = 'history' AND symbol IS NOT NULL) WHERE rn = 1)"
        ) + ")"
    ),
    "resample_multi": with_decode(f"SELECT market, symbol, interval, timestamp, {BAR_COLS} FROM ({multi_sql()})"),
    "series_coverage": with_decode(
        "SELECT market, symbol, min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS candles, "
        "((max(timestamp) - min(timestamp)) // 60 + 1 - count(*)) AS missing, count(*) FILTER (WHERE source = 'live') AS live_candles "
        "FROM candles GROUP BY ALL"),
    "audit_gaps": with_decode(
        "SELECT market, symbol, prev + 60 AS first_ts, timestamp - 60 AS last_ts, (timestamp - prev) // 60 - 1 AS missing FROM "
        "(SELECT *, lag(timestamp) OVER (PARTITION BY market, symbol ORDER BY timestamp) AS prev FROM candles) WHERE timestamp - prev > 60"),
    "late_update_report": with_decode(
        "SELECT market, symbol, source, count(*) AS dropped, max(prior - timestamp) AS max_lag FROM ("
        "SELECT *, max(timestamp) OVER (PARTITION BY market, symbol ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior "
        "FROM updates) WHERE timestamp < prior GROUP BY ALL"),
    "audit_feed_diff": with_decode(
        f"""SELECT market, symbol, timestamp,
  CASE WHEN h.op IS NULL THEN 'live_only' WHEN l.op IS NULL THEN 'history_only' ELSE 'differ' END AS kind,
  CASE WHEN l.op IS NULL OR h.op IS NULL THEN 0 ELSE {" + ".join(f"(abs(l.{m} - h.{m}) > 0)::INT" for m in MEASURES)} END::BIGINT AS n_diff
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market, symbol, timestamp ORDER BY seq DESC, pos DESC) rn
      FROM updates WHERE source = 'live') WHERE rn = 1) l
FULL OUTER JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market, symbol, timestamp ORDER BY seq DESC, pos DESC) rn
      FROM updates WHERE source = 'history') WHERE rn = 1) h USING (market, symbol, timestamp)
JOIN (SELECT market, symbol, min(timestamp) lo_t, max(timestamp) hi_t FROM updates WHERE source = 'live' GROUP BY ALL) w USING (market, symbol)
WHERE timestamp BETWEEN lo_t AND hi_t AND (l.op IS NULL OR h.op IS NULL OR {" OR ".join(f"abs(l.{m} - h.{m}) > 0" for m in MEASURES)})"""),
    "symbol_universe": with_decode("SELECT market, asset, symbol, channel FROM universe"),
    "scan_bars": with_decode(f", {STORED} SELECT * FROM stored").replace(")\n, stored", "),\nstored"),
    "route_bars": with_decode(
        f", {STORED} SELECT market, interval, 'ohlcv' || CASE WHEN market = 'spot' THEN '_spot' ELSE '' END || "
        "CASE WHEN interval = '5m' THEN '_5m' ELSE '' END AS table_id, count(*) AS rows FROM stored GROUP BY ALL").replace(")\n, stored", "),\nstored"),
    "last_timestamps": with_decode(
        f", {STORED} SELECT market, interval, symbol, max(timestamp) AS last_timestamp FROM stored "
        "WHERE (market, symbol) IN (SELECT market, symbol FROM universe) AND (market, interval) IN (SELECT * FROM cfg_intervals) GROUP BY ALL"
    ).replace(")\n, stored", "),\nstored"),
    "default_cursors": with_decode(f", {STORED}, {CURSORS} SELECT * FROM cursors").replace(")\n, stored", "),\nstored"),
    "resume_points": with_decode(f", {STORED}, {CURSORS} SELECT * FROM resume").replace(")\n, stored", "),\nstored"),
    "cursor_recovery": with_decode(
        f""", {STORED}, {CURSORS}
SELECT r.market, r.symbol,
  coalesce((SELECT max(timestamp) FROM stored s WHERE s.market = r.market AND s.symbol = r.symbol AND s.interval = '5m'), 0) AS last_5m,
  coalesce((SELECT max(timestamp) FROM stored s WHERE s.market = r.market AND s.symbol = r.symbol AND s.interval = '1h'), 0) AS last_1h,
  r.resume_ms FROM resume r""").replace(")\n, stored", "),\nstored"),
    "after_cursor": with_decode(
        f""", {STORED}, {CURSORS}
SELECT b.market, b.symbol, b.interval, b.timestamp FROM ({multi_sql()}) b
LEFT JOIN cursors c USING (market, interval, symbol) WHERE b.timestamp > coalesce(c.last_timestamp, 0)""").replace(")\n, stored", "),\nstored"),
    "scan_history": with_decode(
        f""", {STORED}, {CURSORS}
SELECT h.seq, h.pos, h.market, h.symbol, {integer("json_extract_string(h.value, '$[0]')")} AS t, h.value
FROM candle_history h JOIN resume r USING (market, symbol)
WHERE json_valid(h.value) AND json_type(h.value) = 'ARRAY' AND {integer("json_extract_string(h.value, '$[0]')")} >= r.resume_ms""").replace(")\n, stored", "),\nstored"),
    "audit_duplicates": with_decode(
        f""", {STORED}
SELECT market, interval, symbol, timestamp, count(*) AS copies, count(DISTINCT ({BAR_COLS})) = 1 AS identical
FROM stored GROUP BY ALL HAVING count(*) > 1""").replace(")\n, stored", "),\nstored"),
    "bar_store_audit": with_decode(
        f""", {STORED}
SELECT 'duplicate' AS "check", market, interval, symbol, timestamp AS first_ts, timestamp AS last_ts, count(*) AS n
FROM stored GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'gap', market, interval, symbol, prev + step, timestamp - step, (timestamp - prev) // step - 1 FROM (
  SELECT *, lag(timestamp) OVER (PARTITION BY market, interval, symbol ORDER BY timestamp) AS prev,
         CASE interval WHEN '5m' THEN 300 ELSE 3600 END AS step
  FROM (SELECT DISTINCT market, interval, symbol, timestamp FROM stored)) WHERE timestamp - prev > step""").replace(")\n, stored", "),\nstored"),
    "audit_freshness": """WITH a AS (SELECT greatest((SELECT max(ping_at) FROM pings), (SELECT max(start_at) FROM monitors)) AS as_of)
SELECT m.tag, p.last_ping,
  CASE WHEN p.last_ping IS NOT NULL THEN CASE WHEN a.as_of - p.last_ping > m.interval_sec THEN 'ping delayed' ELSE 'ok' END
       ELSE CASE WHEN a.as_of - m.start_at > m.start_time THEN 'start delayed' ELSE 'ok' END END AS status
FROM monitors m LEFT JOIN (SELECT tag, max(ping_at) AS last_ping FROM pings GROUP BY tag) p USING (tag), a""",
    "events_hourly_bars": EVENTS_HOURLY_BARS,
    "lineitem_candle_bars": LINEITEM_CANDLE_BARS,
    "history_backfill": HISTORY_BACKFILL,
    "append_bars": HISTORY_BACKFILL,
    "backfill_handover": BACKFILL_HANDOVER,
    "incremental_resume": INCREMENTAL_RESUME,
    "settle_candles": SETTLE_CANDLES,
}

for _m in BAR:
    QUERY_SQL[f"bar_{_m}"] = _bar_measure(_m, (("1h", 3600),) if _m == "twap_5m" else (("5m", 300), ("1h", 3600)))

# Live-only views: what the stream settles once the whole log is consumed.
_LIVE_ONLY = "(SELECT * FROM updates WHERE source = 'live')"

QUERY_SQL["stream_updates"] = "SELECT seq, market, received_at, value FROM candle_messages"
QUERY_SQL["stream_drop_late"] = with_decode(
    f"SELECT source, market, symbol, seq, pos, timestamp, {CANDLE_COLS} FROM kept", updates=_LIVE_ONLY)
QUERY_SQL["stream_upsert"] = with_decode(
    f"SELECT market, symbol, timestamp, seq, {CANDLE_COLS} FROM candles", updates=_LIVE_ONLY)
QUERY_SQL["stream_bars"] = with_decode(
    f"""SELECT market, interval, symbol, timestamp, {BAR_COLS} FROM ({multi_sql()})
WHERE (market, interval) IN (SELECT market, interval FROM cfg_intervals)""",
    updates="(SELECT * FROM updates WHERE source = 'live' AND (market, symbol) IN (SELECT market, symbol FROM universe))",
)
QUERY_SQL["stream_restart"] = QUERY_SQL["stream_bars"]
QUERY_SQL["stream_emit_closed"] = with_decode(
    f"""SELECT b.market, b.symbol, b.interval, b.timestamp,
  (SELECT min(k.seq) FROM kept k WHERE k.market = b.market AND k.symbol = b.symbol
     AND k.timestamp >= b.timestamp + CASE b.interval WHEN '5m' THEN 300 ELSE 3600 END) AS closed_by_seq
FROM ({multi_sql()}) b""",
    updates=_LIVE_ONLY,
)

QUERY_SQL["audit_bar_drift"] = with_decode(
    f""", {STORED}
SELECT market, interval, symbol, timestamp,
  CASE WHEN r.op IS NULL AND r.timestamp IS NULL THEN 'stored_only' WHEN s.timestamp IS NULL THEN 'rebuilt_only' ELSE 'differ' END AS kind,
  CASE WHEN r.timestamp IS NULL OR s.timestamp IS NULL THEN 0 ELSE {" + ".join(
        f"(CASE WHEN s.{m} IS NULL AND r.{m} IS NULL THEN 0 WHEN s.{m} IS NULL OR r.{m} IS NULL THEN 1 "
        f"WHEN isfinite(s.{m}) AND isfinite(r.{m}) THEN (abs(s.{m} - r.{m}) > 1e-9 * greatest(abs(s.{m}), abs(r.{m}), 1e-300))::INT "
        f"ELSE (s.{m} <> r.{m})::INT END)" for m in BAR)} END::BIGINT AS n_diff
FROM (SELECT DISTINCT * FROM stored) s
FULL OUTER JOIN (
  SELECT b.* FROM ({multi_sql()}) b
  JOIN (SELECT market, interval, symbol, min(timestamp) lo_t, max(timestamp) hi_t FROM stored GROUP BY ALL) w
  USING (market, interval, symbol) WHERE b.timestamp BETWEEN w.lo_t AND w.hi_t
) r USING (market, interval, symbol, timestamp)
WHERE s.timestamp IS NULL OR r.timestamp IS NULL OR {" OR ".join(
        f"(CASE WHEN s.{m} IS NULL AND r.{m} IS NULL THEN false WHEN s.{m} IS NULL OR r.{m} IS NULL THEN true "
        f"WHEN isfinite(s.{m}) AND isfinite(r.{m}) THEN abs(s.{m} - r.{m}) > 1e-9 * greatest(abs(s.{m}), abs(r.{m}), 1e-300) "
        f"ELSE s.{m} <> r.{m} END)" for m in BAR)}""").replace(")\n, stored", "),\nstored")

_LATE = """(SELECT *, max(timestamp) OVER (PARTITION BY market, symbol ORDER BY seq
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM updates WHERE source = 'live')"""
QUERY_SQL["stream_late_report"] = with_decode(
    f"SELECT market, symbol, count(*) AS dropped, max(prior - timestamp) AS max_lag FROM {_LATE} "
    "WHERE timestamp < prior GROUP BY ALL")

FINAL = """, over AS (
  SELECT DISTINCT 'live' AS source, seq, 0::BIGINT AS pos, json_extract_string(value, '$.data.k.x') = 'true' AS x,
    NULL::DOUBLE AS fetched FROM candle_messages WHERE json_valid(value)
  UNION ALL SELECT DISTINCT 'history', seq, pos, NULL, epoch(fetched_at) FROM candle_history
),
final AS (
  SELECT u.* FROM {updates} u JOIN over o USING (source, seq, pos)
  QUALIFY row_number() OVER (PARTITION BY market, symbol, timestamp
    ORDER BY coalesce(x, fetched >= timestamp + 60, false) DESC, seq DESC, pos DESC) = 1
)"""

_CONFIGURED = "(SELECT * FROM updates WHERE (market, symbol) IN (SELECT market, symbol FROM universe))"
QUERY_SQL["restate_bars"] = with_decode(
    FINAL.replace("{updates}", _CONFIGURED) + f""", changed AS (
  SELECT f.market, f.symbol, f.timestamp FROM final f LEFT JOIN candles c USING (market, symbol, timestamp)
  WHERE c.seq IS NULL OR {" OR ".join(f"f.{m} <> c.{m}" for m in MEASURES)}
)
SELECT b.market, b.interval, b.symbol, b.timestamp, {", ".join("b." + m for m in BAR)}, count(*) AS changed_minutes
FROM ({multi_sql("final")}) b JOIN changed c ON c.market = b.market AND c.symbol = b.symbol
  AND c.timestamp >= b.timestamp AND c.timestamp < b.timestamp + CASE b.interval WHEN '5m' THEN 300 ELSE 3600 END
WHERE (b.market, b.interval) IN (SELECT market, interval FROM cfg_intervals) GROUP BY ALL""",
    updates=_CONFIGURED)

QUERY_SQL["bar_store_repair"] = with_decode(
    FINAL.replace("{updates}", "updates") + f""", {STORED}
SELECT b.market, b.interval, b.symbol, b.timestamp, {", ".join("b." + m for m in BAR)} FROM ({multi_sql("final")}) b
JOIN (SELECT market, interval, symbol, min(timestamp) AS a, max(timestamp) AS z FROM stored GROUP BY ALL) s
  USING (market, interval, symbol)
WHERE b.timestamp > a AND b.timestamp < z
  AND (b.market, b.interval, b.symbol, b.timestamp) NOT IN (SELECT (market, interval, symbol, timestamp) FROM stored)""")

QUERY_SQL["bar_store_compact"] = f"WITH {STORED} SELECT DISTINCT * FROM stored"

QUERY_SQL["live_takeover"] = with_decode(
    f"""
SELECT b.market, b.interval, b.symbol, b.timestamp, {", ".join("b." + m for m in BAR)} FROM ({multi_sql()}) b
JOIN cursors c USING (market, interval, symbol) WHERE b.timestamp > c.last_timestamp""",
    updates=_CONFIGURED, pre=f"{STORED},\n{CURSORS},\n")

QUERY_SQL["stream_silence"] = with_decode(
    """SELECT market, symbol, spoke AS quiet_since, next AS resumed_at FROM (
  SELECT u.market, u.symbol, m.received_at AS spoke,
    lead(m.received_at) OVER (PARTITION BY u.market, u.symbol ORDER BY m.received_at) AS next
  FROM updates u JOIN candle_messages m USING (seq) WHERE source = 'live')
WHERE coalesce(next, (SELECT max(received_at) FROM candle_messages)) - spoke > INTERVAL 300 SECOND""")

QUERY_SQL["upload_watchdog"] = with_decode(
    f""", uploads AS (
  SELECT b.market, floor(epoch(min(m.received_at)))::BIGINT AS ping_at
  FROM ({multi_sql()}) b JOIN kept k ON k.market = b.market AND k.symbol = b.symbol
    AND k.timestamp >= b.timestamp + CASE b.interval WHEN '5m' THEN 300 ELSE 3600 END
  JOIN candle_messages m ON m.seq = k.seq
  WHERE (b.market, b.interval) IN (SELECT market, interval FROM cfg_intervals)
  GROUP BY b.market, b.interval, b.symbol, b.timestamp
), times AS (
  SELECT market, floor(epoch(min(received_at)))::BIGINT AS start_at,
    (SELECT floor(epoch(max(received_at)))::BIGINT FROM candle_messages) AS as_of
  FROM candle_messages GROUP BY market
), waits AS (
  SELECT market, count(ping_at) AS uploads, min(ping_at) AS first_ping, max(ping_at) AS last_ping,
    max(ping_at - prev) AS between_pings, any_value(start_at) AS start_at, any_value(as_of) AS as_of
  FROM (SELECT *, lag(ping_at) OVER (PARTITION BY market ORDER BY ping_at) AS prev FROM times LEFT JOIN uploads USING (market))
  GROUP BY market
), judged AS (
  SELECT *, coalesce(first_ping, as_of) - start_at AS w1, greatest(between_pings, as_of - last_ping) AS w2 FROM waits
)
SELECT market, uploads, first_ping, last_ping, greatest(w1, w2) AS longest_wait,
  CASE WHEN w1 > 3900 THEN 'start delayed' WHEN w2 > 3900 THEN 'ping delayed' ELSE 'ok' END AS status FROM judged""",
    updates="(SELECT * FROM updates WHERE source = 'live' AND (market, symbol) IN (SELECT market, symbol FROM universe))")

QUERY_SQL["service_upkeep"] = f"""WITH live AS ({BACKFILL_HANDOVER}), restated AS ({QUERY_SQL["restate_bars"]})
SELECT market, interval, symbol, timestamp, {BAR_COLS}, changed_minutes FROM restated
UNION ALL SELECT *, 0 FROM live l
WHERE NOT EXISTS (SELECT 1 FROM restated r WHERE (r.market, r.interval, r.symbol, r.timestamp)
                  = (l.market, l.interval, l.symbol, l.timestamp))"""

_ALL_HISTORY = "(SELECT * FROM candle_history UNION ALL SELECT * FROM candle_archive)"


def _with_archive(statement: str) -> str:
    """The statement over the history log and its archive as one table."""
    return statement.replace("FROM candle_history", f"FROM {_ALL_HISTORY}")


QUERY_SQL["bar_store_prepend"] = _with_archive(with_decode(
    f"""SELECT market, interval, symbol, timestamp, {BAR_COLS} FROM ({multi_sql()}) b
LEFT JOIN (SELECT market, interval, symbol, min(timestamp) AS oldest FROM stored GROUP BY ALL) USING (market, interval, symbol)
WHERE (market, interval) IN (SELECT market, interval FROM cfg_intervals) AND timestamp > 0
  AND (oldest IS NULL OR timestamp < oldest)""",
    updates="(SELECT * FROM updates WHERE source = 'history' AND (market, symbol) IN (SELECT market, symbol FROM universe))",
    pre=f"{STORED},\n").replace("WHERE prior IS NULL OR timestamp >= prior", ""))

QUERY_SQL["daily_bars"] = _with_archive(with_decode(
    FINAL.replace("{updates}", "updates") + f"""
SELECT market, symbol, timestamp, {BAR_COLS} FROM ({multi_sql("final", (("1d", 86400),))})"""))

QUERY_SQL["feed_outages"] = with_decode("""
, live AS (SELECT DISTINCT market, symbol, timestamp // 60 AS m FROM updates WHERE source = 'live'),
fetched AS (SELECT DISTINCT market, symbol, timestamp // 60 AS m FROM updates WHERE source = 'history'),
span AS (SELECT market, '' AS symbol, min(m) AS a, max(m) AS z FROM live GROUP BY market
         UNION ALL SELECT market, symbol, min(m), max(m) FROM live GROUP BY ALL),
grid AS (SELECT market, symbol, unnest(range(a, z + 1)) AS m FROM span),
lacking AS (
  SELECT g.* FROM grid g WHERE symbol = '' AND (market, m) NOT IN (SELECT (market, m) FROM live)
  UNION ALL SELECT g.* FROM grid g WHERE symbol <> '' AND (market, symbol, m) NOT IN (SELECT (market, symbol, m) FROM live)
    AND (market, m) IN (SELECT (market, m) FROM live)
),
runs AS (SELECT *, m - row_number() OVER (PARTITION BY market, symbol ORDER BY m) AS run,
  CASE WHEN symbol = '' THEN (market, m) IN (SELECT (market, m) FROM fetched)
       ELSE (market, symbol, m) IN (SELECT (market, symbol, m) FROM fetched) END AS again FROM lacking)
SELECT CASE WHEN symbol = '' THEN 'outage' ELSE 'gap' END AS kind, market, symbol, min(m) * 60 AS first_ts, max(m) * 60 AS last_ts,
  count(*) AS missing, count(*) FILTER (WHERE again) AS refetched
FROM runs GROUP BY market, symbol, run""")

QUERY_SQL["return_correlations"] = """WITH bars AS (
  SELECT DISTINCT market, symbol, timestamp, cl FROM bars_1h WHERE isfinite(cl) AND cl > 0
), returns AS (
  SELECT b.market, b.symbol, b.timestamp, ln(b.cl / p.cl) AS r FROM bars b
  JOIN bars p ON p.market = b.market AND p.symbol = b.symbol AND p.timestamp = b.timestamp - 3600
)
SELECT a.market, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
  CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS corr
FROM returns a JOIN returns b ON a.market = b.market AND a.timestamp = b.timestamp AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 3"""
