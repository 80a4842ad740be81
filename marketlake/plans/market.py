"""Jobs over the bar and trade feeds: decoding, quotes and serving documents, and feed reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import candles, messages, quality, quotes
from marketlake.plans import inputs
from marketlake.sources.feeds import read_feed

DEFAULT_PERIOD = (dt.datetime(2024, 5, 10), dt.datetime(2024, 5, 11))


def bar_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """One tick per pair of each bar message."""
    inputs.prepare(spark)
    return inputs.ticks(spark, folder)


def trade_records(spark: SparkSession, folder: str) -> DataFrame:
    """One typed, unvalidated trade row per trade message."""
    inputs.prepare(spark)
    return inputs.trades(spark, folder)


def minute_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum close per asset, currency and one-minute window over all ticks."""
    inputs.prepare(spark)
    return inputs.minute_quotes(spark, folder)


def hourly_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum close per asset, currency and hour, with the minutes that hold a tick."""
    inputs.prepare(spark)
    return quotes.hourly_quotes(inputs.ticks(spark, folder))


def quotes_by_processing_date(spark: SparkSession, folder: str, processing_date: dt.date | None = None) -> DataFrame:
    """Minute quotes keyed by the date they are processed on (today unless a date is given)."""
    inputs.prepare(spark)
    mode = processing_date if processing_date is not None else "processing"
    return quotes.minute_quotes(inputs.ticks(spark, folder), ref_date=mode)


def serving_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Minute quotes as dashboard documents with ``HH:mm`` and ``yyyy-MM-dd`` text."""
    inputs.prepare(spark)
    return quotes.serving_documents(inputs.minute_quotes(spark, folder))


def usd_serving_documents(spark: SparkSession, folder: str, currency: str = "USD") -> DataFrame:
    """Serving documents quoted in one currency (US dollars by default)."""
    inputs.prepare(spark)
    return quotes.filter_currency(quotes.serving_documents(inputs.minute_quotes(spark, folder)), currency)


def quotes_in_period(spark: SparkSession, folder: str, period_start=DEFAULT_PERIOD[0], period_end=DEFAULT_PERIOD[1]) -> DataFrame:
    """Minute quotes whose window starts in ``[period_start, period_end)``.

    The range is applied to the ticks' window start before aggregating, so only that range is shuffled.
    """
    inputs.prepare(spark)
    t = quotes.ticks_for_windows(inputs.ticks(spark, folder), period_start, period_end)
    return quotes.filter_period(quotes.minute_quotes(t), period_start, period_end)


def latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The last priced quote of each asset and currency."""
    inputs.prepare(spark)
    return quotes.latest_quotes(inputs.minute_quotes(spark, folder))


def late_bar_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks a streaming quote job with a two-minute watermark would drop as late."""
    inputs.prepare(spark)
    return quotes.late_bar_ticks(inputs.ticks(spark, folder))


def unparsed_bar_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Bar messages that yield no tick, with the reason."""
    inputs.prepare(spark)
    return messages.unparsed_bar_messages(read_feed(spark, folder, inputs.BAR_FEED))


def unparsed_trade_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Trade messages failing a check, with the first failing check."""
    inputs.prepare(spark)
    return messages.unparsed_trade_messages(read_feed(spark, folder, inputs.TRADE_FEED))


def repeated_trade_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids carried by more than one message."""
    inputs.prepare(spark)
    return quality.repeated_trade_ids(inputs.trades(spark, folder, with_received_at=True))


def feed_minute_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Bar feed health per asset, currency and day."""
    inputs.prepare(spark)
    return quality.feed_minute_coverage(inputs.ticks(spark, folder))


def trade_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per trade partition date and how many are misfiled."""
    inputs.prepare(spark)
    return quality.trade_partition_counts(inputs.trades(spark, folder))


def bar_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How late bar ticks arrive, per asset, currency and day."""
    inputs.prepare(spark)
    return quality.bar_arrival_delay(inputs.ticks(spark, folder))


def quote_gaps(spark: SparkSession, folder: str, max_silence: str = "10 minutes") -> DataFrame:
    """Minutes of a pair's active sessions that have no usable close, and why."""
    inputs.prepare(spark)
    return quality.quote_gaps(inputs.ticks(spark, folder), max_silence)


def daily_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Daily open, high, low, close, volume and volume-weighted price of every pair."""
    inputs.prepare(spark)
    return candles.daily_candles(candles.last_bars(read_feed(spark, folder, inputs.BAR_FEED)))
