"""Per-series stream state, applied with ``applyInPandasWithState``.

Spark's watermark is global: a fast series would close a slow series' window.
Here every series keeps its own zero-delay watermark (its newest minute) in
group state, together with the candles of its open buckets. For each
micro-batch and series the function:

1. sorts the series' new updates by ``(seq, pos)``;
2. drops updates older than the newest minute of an earlier delivery (late);
3. upserts the survivors: a revision replaces the minute it revises;
4. releases the candles of every bucket that a later bucket of the same series
   has just closed, once per interval, tagged with the ``seq`` of the update
   that closed it;
5. evicts candles that no open bucket needs, so state stays at most one
   longest-interval bucket per series.

Rejected messages come without a symbol and pass through as they are, without any state.

Without timers nothing is released for a quiet series: its last bucket stays
open, and bars are never changed or retracted once released.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from barforge.schemas import CANDLE_MEASURES

STATE_SCHEMA = T.StructType(
    [T.StructField("newest", T.LongType())]
    + [T.StructField(c, T.ArrayType(T.LongType())) for c in ("ts", "seq", "pos")]
    + [T.StructField(m, T.ArrayType(T.DoubleType())) for m in CANDLE_MEASURES]
)

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("interval_sec", T.LongType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("closed_by_seq", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("pos", T.LongType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in CANDLE_MEASURES]
    + [T.StructField("reason", T.StringType())]
)
"""Rows released by the state function. ``kind`` is ``closed`` for candles of a
closed bucket (one copy per interval), ``kept`` for surviving updates, ``late`` for a
per-series summary of dropped ones (``timestamp`` = greatest lag, ``seq`` = count) and
``held`` for a per-series summary of what stays in state (``timestamp`` = oldest
held minute, ``seq`` = candles held, ``bucket`` = start of the oldest open
bucket). ``reject`` marks a rejected message with its ``reason``."""

_CANDLE_COLS = ["timestamp", "seq", "pos", *CANDLE_MEASURES]


def _held_frame(state: GroupState) -> pd.DataFrame:
    if not state.exists:
        return pd.DataFrame({c: pd.Series(dtype="int64" if c in ("timestamp", "seq", "pos") else "float64") for c in _CANDLE_COLS})
    s = state.get
    data = {"timestamp": s[1], "seq": s[2], "pos": s[3]}
    for i, m in enumerate(CANDLE_MEASURES):
        data[m] = s[4 + i]
    return pd.DataFrame(data).astype({"timestamp": "int64", "seq": "int64", "pos": "int64"})


def _bucket(ts, n: int):
    return ts - np.mod(ts, n)


def _out(kind: str, market: str, symbol: str, frame: pd.DataFrame, **cols) -> pd.DataFrame:
    out = pd.DataFrame({"kind": kind, "market": market, "symbol": symbol}, index=frame.index)
    for name in ("interval", "interval_sec", "bucket", "closed_by_seq"):
        out[name] = cols.get(name)
    for c in _CANDLE_COLS:
        out[c] = frame[c] if c in frame else None
    out["reason"] = cols.get("reason")
    return out


def make_series_state_fn(
    intervals: dict[str, dict[str, int]],
    default: dict[str, int] | None = None,
    log_updates: bool = False,
    report_held: bool = False,
    report_late: bool = False,
):
    """Build the state function.

    ``intervals`` maps a market to its configured ``{name: seconds}``; markets
    not listed use ``default`` (no bars when it is empty). With
    ``log_updates`` the surviving updates are emitted too (``kind = 'kept'``);
    with ``report_held`` a per-series state summary is emitted each batch, and with
    ``report_late`` a summary of the updates dropped as late.
    """

    def settle_series(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        market, symbol = key
        if symbol is None:
            for rejects in batches:
                yield _out("reject", market, symbol, rejects[["seq", "pos"]], reason=rejects["reason"])
            return
        rows = pd.concat(list(batches), ignore_index=True)
        if rows.empty:
            return
        rows = rows.sort_values(["seq", "pos"], kind="stable").reset_index(drop=True)
        newest0 = state.get[0] if state.exists else None

        # 1. late drop: newest minute over strictly earlier deliveries
        seq = rows["seq"].to_numpy()
        earlier = np.searchsorted(seq, seq, side="left")  # how many rows came in earlier deliveries
        newest_yet = np.maximum.accumulate(rows["timestamp"].to_numpy())
        prior = np.where(earlier > 0, newest_yet[earlier - 1], np.nan)
        if newest0 is not None:
            prior = np.fmax(prior, float(newest0))
        keep = np.isnan(prior) | (rows["timestamp"].to_numpy() >= prior)
        kept = rows[keep].reset_index(drop=True)
        if report_late and not keep.all():
            lag = (prior - rows["timestamp"].to_numpy())[~keep]
            yield _out("late", market, symbol, pd.DataFrame({"timestamp": [int(lag.max())], "seq": [len(lag)], "pos": [None]}))
        if log_updates and not kept.empty:
            yield _out("kept", market, symbol, kept)
        if kept.empty:
            return

        # 2. upsert: last (seq, pos) per minute wins, whole row
        held = _held_frame(state)
        merged = pd.concat([held, kept[_CANDLE_COLS]], ignore_index=True)
        merged = merged.sort_values(["seq", "pos"], kind="stable")
        candles = merged.drop_duplicates("timestamp", keep="last").sort_values("timestamp")

        # 3. release closed buckets, per interval
        run = np.maximum.accumulate(kept["timestamp"].to_numpy())
        if newest0 is not None:
            run = np.maximum(run, newest0)
        newest = int(run[-1])
        ts = candles["timestamp"].to_numpy()
        open_from = newest
        for name, n in intervals.get(market, default or {}).items():
            open_now = int(_bucket(newest, n))
            open_from = min(open_from, open_now)
            was_open = int(_bucket(newest0, n)) if newest0 is not None else None
            b = _bucket(ts, n)
            closing = b < open_now
            if was_open is not None:
                closing &= b >= was_open
            if not closing.any():
                continue
            released = candles[closing]
            rb = b[closing]
            first = np.searchsorted(run, rb + n, side="left")
            closer = kept["seq"].to_numpy()[first]
            yield _out("closed", market, symbol, released, interval=name, interval_sec=n,
                       bucket=rb, closed_by_seq=closer)

        # 4. evict what no open bucket needs
        remaining = candles[ts >= open_from]
        if report_held:
            summary = pd.DataFrame({"timestamp": [int(remaining["timestamp"].min()) if len(remaining) else None],
                                    "seq": [len(remaining)], "pos": [None]})
            yield _out("held", market, symbol, summary, bucket=open_from)
        state.update((
            newest,
            remaining["timestamp"].astype("int64").tolist(),
            remaining["seq"].astype("int64").tolist(),
            remaining["pos"].astype("int64").tolist(),
            *[remaining[m].astype("float64").tolist() for m in CANDLE_MEASURES],
        ))

    return settle_series
