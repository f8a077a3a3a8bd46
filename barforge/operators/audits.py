"""Data audits over candles, stored bars and watchdog pings.

Each audit returns one row per finding, so an empty result means clean data.
Gaps are found by comparing each row with the previous row of its series. That
previous row is found in two levels, so no series has to sit in one task: a
window inside each (series, day) handles all but the first row of a day, and a
small per-day table (newest time of every earlier day) supplies the rest.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.once import evaluate_once
from barforge.schemas import CANDLE_MEASURES, SERIES, STORE_BAR_COLUMNS

DAY = 86400


def with_previous(rows: DataFrame, keys: list[str], ts: str = "timestamp", block: int = DAY) -> DataFrame:
    """Add ``prev_ts``: the greatest ``ts`` of the same ``keys`` below this row's.

    ``rows`` must be unique on ``keys + [ts]``.
    """
    blocked = rows.withColumn("_block", F.col(ts) - F.pmod(F.col(ts), F.lit(block)))
    per_block = blocked.groupBy(*keys, "_block").agg(F.max(ts).alias("_newest"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(*keys, "_block", F.max("_newest").over(earlier).alias("_before"))
    inside = Window.partitionBy(*keys, "_block").orderBy(ts)
    prev = F.coalesce(F.lag(ts).over(inside), F.col("_before"))
    return blocked.join(per_block, [*keys, "_block"]).withColumn("prev_ts", prev).drop("_block", "_before")


def audit_gaps(candles: DataFrame, step: int = 60) -> DataFrame:
    """Runs of missing minutes inside each series: ``first_ts, last_ts, missing``."""
    c = with_previous(candles.select(*SERIES, "timestamp"), SERIES)
    gap = c.where(F.col("timestamp") - F.col("prev_ts") > step)
    return gap.select(
        *SERIES,
        (F.col("prev_ts") + step).alias("first_ts"),
        (F.col("timestamp") - step).alias("last_ts"),
        ((F.col("timestamp") - F.col("prev_ts")) / step - 1).cast("long").alias("missing"),
    )


def audit_duplicates(stored: DataFrame) -> DataFrame:
    """Bar keys stored more than once, with ``copies`` and whether all copies are
    equal in every column (``identical``)."""
    keys = ["market", "interval", "symbol", "timestamp"]
    values = [c for c in STORE_BAR_COLUMNS if c not in keys]
    row = F.struct(*values)
    agg = stored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    return agg.where(F.col("copies") > 1).select(
        *keys, "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


def bar_store_audit(stored: DataFrame) -> DataFrame:
    """Duplicated keys and missing buckets of the stored bar tables in one report:
    ``check, market, interval, symbol, first_ts, last_ts, n``."""
    keys = ["market", "interval", "symbol"]
    counted = stored.groupBy(*keys, "timestamp").agg(F.count(F.lit(1)).alias("copies"))
    dups = counted.where(F.col("copies") > 1).select(
        F.lit("duplicate").alias("check"), *keys,
        F.col("timestamp").alias("first_ts"), F.col("timestamp").alias("last_ts"),
        F.col("copies").cast("long").alias("n"),
    )
    step = F.when(F.col("interval") == "5m", F.lit(300)).when(F.col("interval") == "1h", F.lit(3600))
    c = with_previous(counted.select(*keys, "timestamp"), keys).withColumn("step", step)
    gaps = c.where(F.col("timestamp") - F.col("prev_ts") > F.col("step")).select(
        F.lit("gap").alias("check"), *keys,
        (F.col("prev_ts") + F.col("step")).alias("first_ts"),
        (F.col("timestamp") - F.col("step")).alias("last_ts"),
        ((F.col("timestamp") - F.col("prev_ts")) / F.col("step") - 1).cast("long").alias("n"),
    )
    return dups.unionByName(gaps)


def audit_feed_diff(live: DataFrame, history: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Minutes where the live feed and history fetches disagree, or only one has it.

    Each side is settled alone (greatest ``(seq, pos)`` per minute, no late drop).
    Only minutes inside a series' live window (first to last live minute) count.
    ``kind`` is ``live_only``, ``history_only`` or ``differ``; ``n_diff`` counts
    measures differing by more than ``tolerance``.
    """
    window = live.groupBy(*SERIES).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    inside = history.join(window, SERIES).where(F.col("timestamp").between(F.col("first"), F.col("last")))
    # Both sides meet in one aggregate, which combines revisions before its shuffle, so no join of candles is needed.
    update = F.struct("seq", "pos", *CANDLE_MEASURES)
    sides = live.select(*SERIES, "timestamp", update.alias("live"), F.lit(None).alias("history")).unionByName(
        inside.select(*SERIES, "timestamp", F.lit(None).alias("live"), update.alias("history"))
    )
    both = sides.groupBy(*SERIES, "timestamp").agg(F.max("live").alias("live"), F.max("history").alias("history"))
    apart = [F.abs(F.col(f"live.{m}") - F.col(f"history.{m}")) > tolerance for m in CANDLE_MEASURES]
    n_diff = reduce(lambda x, y: x + y, [F.when(differs, 1).otherwise(0) for differs in apart])
    kind = (
        F.when(F.col("history").isNull(), "live_only")
        .when(F.col("live").isNull(), "history_only")
        .when(n_diff > 0, "differ")
    )
    found = both.select(*SERIES, "timestamp", kind.alias("kind"), n_diff.cast("long").alias("n_diff"))
    return found.where(F.col("kind").isNotNull())


def audit_freshness(monitors: DataFrame, pings: DataFrame, as_of: int | None = None) -> DataFrame:
    """Watchdog as a query: per monitor ``tag, last_ping, status``.

    ``status`` is ``start delayed`` when a monitor never pinged and ``as_of`` is
    more than ``start_time`` after ``start_at``; ``ping delayed`` when its last
    ping is more than ``interval_sec`` before ``as_of``; else ``ok``. Both tests
    are strict. ``as_of`` defaults to the newest ping or registration seen.
    """
    if as_of is None:
        p = pings.agg(F.max("ping_at")).first()[0]
        m = monitors.agg(F.max("start_at")).first()[0]
        as_of = max(v for v in (p, m, 0) if v is not None)
    last = pings.groupBy("tag").agg(F.max("ping_at").alias("last_ping"))
    j = monitors.join(last, "tag", "left")
    now = F.lit(int(as_of))
    status = (
        F.when(F.col("last_ping").isNotNull(),
               F.when(now - F.col("last_ping") > F.col("interval_sec"), "ping delayed").otherwise("ok"))
        .otherwise(F.when(now - F.col("start_at") > F.col("start_time"), "start delayed").otherwise("ok"))
    )
    return j.select("tag", F.col("last_ping").cast("long").alias("last_ping"), status.alias("status"))


def longest_waits(monitors: DataFrame, pings: DataFrame, as_of: int, limit: int) -> DataFrame:
    """How long each monitor waited at most for a ping, from its start until ``as_of``.

    Columns: ``tag, uploads`` (number of pings), ``first_ping, last_ping, longest_wait`` and
    ``status``: ``start delayed`` if the first wait is beyond ``limit``, ``ping delayed`` if a
    later one is, else ``ok``. Pings of one second count as one when waits are measured.
    """
    counted = pings.groupBy("tag", "ping_at").agg(F.count(F.lit(1)).alias("n"))
    between = with_previous(counted, ["tag"], "ping_at").groupBy("tag").agg(
        F.sum("n").alias("uploads"), F.min("ping_at").alias("first_ping"), F.max("ping_at").alias("last_ping"),
        F.max(F.col("ping_at") - F.col("prev_ts")).alias("between"),
    )
    rows = monitors.join(between, "tag", "left")
    start = F.coalesce("first_ping", F.lit(as_of)) - F.col("start_at")
    later = F.greatest("between", F.lit(as_of) - F.col("last_ping"))
    status = F.when(start > limit, "start delayed").when(later > limit, "ping delayed").otherwise("ok")
    return rows.select(
        "tag", F.coalesce("uploads", F.lit(0)).cast("long").alias("uploads"), "first_ping", "last_ping",
        F.greatest(start, later).cast("long").alias("longest_wait"), status.alias("status"),
    )


def series_coverage(candles: DataFrame) -> DataFrame:
    """Per series: first and last minute, candles present, minutes missing and how
    many candles came from the live feed (needs a ``source`` column)."""
    agg = candles.groupBy(*SERIES).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("candles"),
        F.count(F.when(F.col("source") == "live", 1)).alias("live_candles"),
    )
    missing = ((F.col("last_ts") - F.col("first_ts")) / 60 + 1 - F.col("candles")).cast("long")
    return agg.select(*SERIES, "first_ts", "last_ts", "candles", missing.alias("missing"), "live_candles")


def late_update_report(late: DataFrame) -> DataFrame:
    """Per series and log: ``dropped`` late updates and their greatest ``max_lag``."""
    return late.groupBy(*SERIES, "source").agg(
        F.count(F.lit(1)).alias("dropped"), F.max("lag").cast("long").alias("max_lag")
    )


def audit_bar_drift(stored: DataFrame, rebuilt: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Stored bars against bars rebuilt from the landed logs.

    Within each stored series' span (first to last stored bar per market,
    interval and symbol), one row per bar key that only one side has
    (``stored_only``, ``rebuilt_only``) or whose measures differ
    (``differ``, ``n_diff`` measures beyond ``rel_tol`` relative difference;
    an infinity differs from any finite value). Copies of a stored key count once.
    """
    keys = ["market", "interval", "symbol", "timestamp"]
    measures = [c for c in STORE_BAR_COLUMNS if c not in keys]
    one = stored.groupBy(*keys).agg(F.min(F.struct(*measures)).alias("s"))
    span = one.groupBy("market", "interval", "symbol").agg(
        F.min("timestamp").alias("span_lo"), F.max("timestamp").alias("span_hi")
    )
    r = rebuilt.select(*keys, F.struct(*measures).alias("r"))
    r = r.join(span, ["market", "interval", "symbol"]).where(
        F.col("timestamp").between(F.col("span_lo"), F.col("span_hi"))
    ).drop("span_lo", "span_hi")
    both = one.join(r, keys, "full_outer")

    def differs(m: str) -> Column:
        a, b = F.col(f"s.{m}"), F.col(f"r.{m}")
        scale = F.greatest(F.abs(a), F.abs(b), F.lit(1e-300))
        finite = (F.abs(a) < F.lit(float("inf"))) & (F.abs(b) < F.lit(float("inf")))
        return (
            F.when(a.isNull() & b.isNull(), False)
            .when(a.isNull() | b.isNull(), True)
            .when(finite, F.abs(a - b) > F.lit(rel_tol) * scale)
            .otherwise(a != b)
        )

    n_diff = reduce(lambda x, y: x + y, [differs(m).cast("long") for m in measures])
    one_sided = F.col("r").isNull() | F.col("s").isNull()
    counted = both.select(*keys, evaluate_once(F.struct(
        F.when(F.col("r").isNull(), "stored_only").when(F.col("s").isNull(), "rebuilt_only").alias("side"),
        F.when(one_sided, F.lit(0)).otherwise(n_diff).cast("long").alias("n_diff"),
    )))
    kind = F.coalesce(F.col("side"), F.when(F.col("n_diff") > 0, F.lit("differ")))
    return counted.select(*keys, kind.alias("kind"), "n_diff").where(F.col("kind").isNotNull())
