"""Jobs over the landed feed: decoding, settling, per-minute measures and bars.

Every job reads the landed logs ``candle_messages`` and ``candle_history`` from
``data_dir`` and returns a DataFrame. "Candles" are the settled minutes of both
logs: valid updates, late updates dropped, the latest revision of each minute.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import audits, bars, updates
from barforge.operators.universe import select_symbols, symbol_universe as _universe
from barforge.schemas import BAR_MEASURES, CANDLE_MEASURES, SERIES, UPDATE_COLUMNS
from barforge.sources import feed
from barforge.session import work_dir
from barforge.sources.tables import read_feed_config, read_history, read_messages, stage


def _logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_messages(spark, data_dir), read_history(spark, data_dir)


def update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid updates of both logs, decoded once and staged as a table."""
    return stage(spark, feed.union_updates(*_logs(spark, data_dir)), work_dir(spark, "update-log"))


def settled_candles(spark: SparkSession, data_dir: str, keep_source: bool = False) -> DataFrame:
    """The candles of both logs (one per market, symbol and minute)."""
    return settle_log(update_log(spark, data_dir), keep_source)


def settle_log(log: DataFrame, keep_source: bool = False) -> DataFrame:
    return updates.settle(log, updates.block_width(log), keep_source=keep_source)


def staged_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candles written once as a table, for jobs that read them twice."""
    return stage(spark, settled_candles(spark, data_dir), work_dir(spark, "candles"))


def decode_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol and candle fields of every live kline message, as text."""
    return feed.decode_updates(read_messages(spark, data_dir))


def decode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named positions of every landed history row, as text."""
    return feed.decode_history(read_history(spark, data_dir))


def filter_candle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live candle events only: ``seq, market, symbol``."""
    return feed.filter_candle_events(read_messages(spark, data_dir))


def feed_errors(spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Write the rejected landed rows of both logs, with their reason, as a table of their own.

    In strict mode the first reject fails the job instead.
    """
    rejects = feed.feed_errors(*_logs(spark, data_dir))
    if strict:
        feed.fail_on_rejects(rejects)
    return stage(spark, rejects, out_dir or work_dir(spark, "feed-errors"))


def cast_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed live and history rows, unreadable measures as NULL."""
    return feed.cast_candles(*_logs(spark, data_dir))


def union_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid updates of both logs as one bag."""
    return feed.union_updates(*_logs(spark, data_dir))


def select_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update log restricted to configured series."""
    return select_symbols(feed.union_updates(*_logs(spark, data_dir)), read_feed_config(spark, data_dir))


def drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that are not older than their series' newest earlier delivery."""
    log = update_log(spark, data_dir)
    return updates.drop_late(log, updates.block_width(log)).select(*UPDATE_COLUMNS)


def latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candles, with the ``seq`` and ``pos`` of their winning update."""
    return settled_candles(spark, data_dir).select(*SERIES, "timestamp", "seq", "pos", *CANDLE_MEASURES)


def late_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late updates dropped per series and log, with their greatest lag."""
    log = update_log(spark, data_dir)
    return audits.late_update_report(updates.late_updates(log, updates.block_width(log)))


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' candles numbered by time."""
    return updates.order_series(staged_candles(spark, data_dir))


def time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute and hourly bucket of every candle."""
    tb = bars.time_buckets(settled_candles(spark, data_dir))
    return tb.select(*SERIES, "timestamp", "interval", "bucket")


def open_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``hi - op`` and ``lo - op`` of every candle."""
    c = bars.minute_features(settled_candles(spark, data_dir))
    return c.select(*SERIES, "timestamp", "hi_op", "lo_op")


def log_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ln(hi / lo)`` and its square for every candle."""
    c = bars.minute_features(settled_candles(spark, data_dir))
    return c.select(*SERIES, "timestamp", "ln_hi_lo", "ln_hi_lo_sqr")


def close_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close change of every candle, restarting per bucket."""
    return bars.close_diff(settled_candles(spark, data_dir)).select(
        *SERIES, "interval", "timestamp", "cl_diff"
    )


def slot_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last present minute of every five-minute slot."""
    return bars.slot_close(settled_candles(spark, data_dir))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hourly bars, newest buckets and NULL measures included."""
    b = bars.resample(settled_candles(spark, data_dir), ["1h"])
    return b.select(*SERIES, "timestamp", *BAR_MEASURES)


def _bar_measure(spark: SparkSession, data_dir: str, measure: str, intervals=bars.DEFAULT_INTERVALS) -> DataFrame:
    b = bars.resample(settled_candles(spark, data_dir), intervals)
    return b.select(*SERIES, "interval", "timestamp", measure)


def bar_op(spark, data_dir):
    """Open of each bar: open of its earliest minute."""
    return _bar_measure(spark, data_dir, "op")


def bar_hi(spark, data_dir):
    """High of each bar."""
    return _bar_measure(spark, data_dir, "hi")


def bar_lo(spark, data_dir):
    """Low of each bar."""
    return _bar_measure(spark, data_dir, "lo")


def bar_cl(spark, data_dir):
    """Close of each bar: close of its latest minute."""
    return _bar_measure(spark, data_dir, "cl")


def bar_volume(spark, data_dir):
    """Total base volume of each bar."""
    return _bar_measure(spark, data_dir, "volume")


def bar_amount(spark, data_dir):
    """Total quote volume of each bar."""
    return _bar_measure(spark, data_dir, "amount")


def bar_trades(spark, data_dir):
    """Total trade count of each bar, as a double."""
    return _bar_measure(spark, data_dir, "trades")


def bar_buy_volume(spark, data_dir):
    """Total taker-buy base volume of each bar."""
    return _bar_measure(spark, data_dir, "buy_volume")


def bar_buy_amount(spark, data_dir):
    """Total taker-buy quote volume of each bar."""
    return _bar_measure(spark, data_dir, "buy_amount")


def bar_twap(spark, data_dir):
    """Mean close of each bar."""
    return _bar_measure(spark, data_dir, "twap")


def bar_twap_5m(spark, data_dir):
    """Hourly mean of the last close of each five-minute slot."""
    return _bar_measure(spark, data_dir, "twap_5m", ["1h"])


def bar_cl_std(spark, data_dir):
    """Sample standard deviation of closes in each bar."""
    return _bar_measure(spark, data_dir, "cl_std")


def bar_cl_diff_std(spark, data_dir):
    """Sample standard deviation of close changes inside each bar."""
    return _bar_measure(spark, data_dir, "cl_diff_std")


def bar_hi_twap(spark, data_dir):
    """Mean high of each bar."""
    return _bar_measure(spark, data_dir, "hi_twap")


def bar_lo_twap(spark, data_dir):
    """Mean low of each bar."""
    return _bar_measure(spark, data_dir, "lo_twap")


def bar_hi_op_max(spark, data_dir):
    """Mean high-minus-open of each bar (a mean despite the name)."""
    return _bar_measure(spark, data_dir, "hi_op_max")


def bar_lo_op_min(spark, data_dir):
    """Mean low-minus-open of each bar (a mean despite the name)."""
    return _bar_measure(spark, data_dir, "lo_op_min")


def bar_ln_hi_lo_mean(spark, data_dir):
    """Mean log range of each bar."""
    return _bar_measure(spark, data_dir, "ln_hi_lo_mean")


def bar_ln_hi_lo_sqr_mean(spark, data_dir):
    """Mean squared log range of each bar."""
    return _bar_measure(spark, data_dir, "ln_hi_lo_sqr_mean")


def closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets followed by a later bucket of the same series."""
    log = update_log(spark, data_dir)
    b = bars.closed_bars(bars.resample(settle_log(log)), bars.newest_minutes(log))
    return b.select(*SERIES, "interval", "timestamp")


def drop_null_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed history bars without a NULL measure.

    Candles here come from the history log alone, with unreadable measures kept
    as NULLs and no late drop, so that bad numbers show up as NULL bars.
    """
    h = feed.cast_candles(None, read_history(spark, data_dir)).where(F.col("symbol").isNotNull())
    h = stage(spark, h, work_dir(spark, "history-cast"))
    candles = updates.latest_revision(h)
    b = bars.drop_null_bars(bars.closed_bars(bars.resample(candles), bars.newest_minutes(h)))
    return b.select(*SERIES, "interval", "timestamp")


def resample_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed, complete 5-minute and hourly bars in one frame."""
    log = update_log(spark, data_dir)
    return bars.resample_multi(settle_log(log), newest=bars.newest_minutes(log))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: span, candles present, minutes missing and live share."""
    return audits.series_coverage(settled_candles(spark, data_dir, keep_source=True))


def audit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing minutes inside each series."""
    return audits.audit_gaps(staged_candles(spark, data_dir))


def audit_feed_diff(spark: SparkSession, data_dir: str, tolerance: float = 0.0) -> DataFrame:
    """Minutes where the live feed and the history fetches disagree."""
    log = update_log(spark, data_dir)
    live = log.where(F.col("source") == "live")
    history = log.where(F.col("source") == "history")
    return audits.audit_feed_diff(live, history, tolerance)


def symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured pairs and channel names per market."""
    return _universe(read_feed_config(spark, data_dir))
