"""Quotes: the maximum close per asset, quote currency and time window, and what is derived from them.

The price of a window is the largest close among its ticks. Bars are polled every few seconds, so one
minute bar arrives many times with changing closes; the maximum absorbs the repeats and re-sends, and
ticks are never summed or counted as market activity.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.timebins import bin_start, duration_seconds, shift, utc_date, utc_time

KEYS = ["asset_id", "asset_type"]


def _ref_date(start_window: Column, mode: str | dt.date) -> Column:
    if isinstance(mode, dt.date):
        return F.lit(mode)
    if mode == "event":
        return utc_date(start_window)
    if mode == "processing":
        return F.current_date()
    raise ValueError(f"unknown ref_date mode {mode!r}")


def minute_quotes(ticks: DataFrame, window: str = "1 minute", ref_date: str | dt.date = "event") -> DataFrame:
    """Batch quotes: one row per asset, currency and epoch-aligned window ``[start, end)`` holding at
    least one tick with an event time, with the largest non-NULL close.

    ``ref_date`` is the event date of the window start by default; ``"processing"`` keys the quote by
    the date it was computed (then it is part of the group, so one window can split at midnight), and
    a literal date pins it. NULL asset or currency values form groups of their own; case matters.

    The window start is grouped as a plain column, so the aggregate's hash partitioning on
    ``(asset_id, asset_type, start_window)`` is reused by the trade join on the same keys.
    """
    width = duration_seconds(window)
    timed = ticks.where(F.col("event_time").isNotNull()).select(
        *KEYS, bin_start("event_time", width).alias("start_window"), "price_crypto"
    )
    if ref_date == "event":
        agg = timed.groupBy(*KEYS, "start_window").agg(F.max("price_crypto").alias("price_crypto"))
        ref = utc_date("start_window")
    else:
        timed = timed.withColumn("ref_date", _ref_date(F.col("start_window"), ref_date))
        agg = timed.groupBy(*KEYS, "ref_date", "start_window").agg(F.max("price_crypto").alias("price_crypto"))
        ref = F.col("ref_date")
    return agg.select(
        *KEYS,
        "start_window",
        shift("start_window", width).alias("end_window"),
        "price_crypto",
        ref.alias("ref_date"),
    )


def hourly_quotes(ticks: DataFrame) -> DataFrame:
    """One-hour quotes rolled up from minute quotes: the hour's largest close and ``n_minutes``, the
    number of distinct minutes of the hour that hold a tick."""
    minutes = minute_quotes(ticks)
    hour = bin_start("start_window", 3600)
    agg = minutes.groupBy(*KEYS, hour.alias("start_window")).agg(
        F.max("price_crypto").alias("price_crypto"), F.count(F.lit(1)).alias("n_minutes")
    )
    return agg.select(
        *KEYS,
        "start_window",
        shift("start_window", 3600).alias("end_window"),
        "price_crypto",
        "n_minutes",
        utc_date("start_window").alias("ref_date"),
    )


def streaming_quotes(
    ticks: DataFrame, window: str = "1 minute", watermark: str = "2 minutes", ref_date: str | dt.date = "event"
) -> DataFrame:
    """The same quotes as :func:`minute_quotes` for a streaming DataFrame of ticks.

    A watermark trails the newest event time by ``watermark``; in append mode a window is emitted once,
    when the watermark passes its end, and ticks for windows already closed are dropped as late.
    """
    timed = ticks.where(F.col("event_time").isNotNull()).withWatermark("event_time", watermark)
    group = [*KEYS, F.window("event_time", window).alias("w")]
    if ref_date != "event":
        timed = timed.withColumn("ref_date", _ref_date(F.col("event_time"), ref_date))
        group.insert(2, F.col("ref_date"))
    agg = timed.groupBy(*group).agg(F.max("price_crypto").alias("price_crypto"))
    ref = utc_date(F.col("w.start")) if ref_date == "event" else F.col("ref_date")
    return agg.select(
        *KEYS,
        F.col("w.start").alias("start_window"),
        F.col("w.end").alias("end_window"),
        "price_crypto",
        ref.alias("ref_date"),
    )


def serving_documents(quotes: DataFrame) -> DataFrame:
    """Dashboard documents: the window start as ``HH:mm`` text and its UTC date as ``yyyy-MM-dd``;
    the window end is dropped. Labels of different days coincide but the rows stay separate."""
    return quotes.select(
        *KEYS,
        F.date_format("start_window", schemas.LABEL_FORMAT).alias("start_window"),
        "price_crypto",
        F.date_format("start_window", schemas.DATE_FORMAT).alias("ref_date"),
    )


def filter_currency(docs: DataFrame, currency: str = "USD") -> DataFrame:
    """Rows quoted in ``currency``, ignoring case; spaces are not trimmed and NULL never passes."""
    return docs.where(F.upper(F.col("asset_type")) == F.lit(currency.upper()))


def filter_period(quotes: DataFrame, start, end) -> DataFrame:
    """Quotes whose window starts in the half-open range ``[start, end)``."""
    return quotes.where((F.col("start_window") >= utc_time(start)) & (F.col("start_window") < utc_time(end)))


def ticks_for_windows(ticks: DataFrame, start, end, window: str = "1 minute") -> DataFrame:
    """Ticks whose window starts in ``[start, end)``: exactly the ticks the quotes of that range are
    made of, so a range can be cut before aggregating, whatever its alignment."""
    begins = bin_start("event_time", duration_seconds(window))
    return ticks.where((begins >= utc_time(start)) & (begins < utc_time(end)))


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """The last priced quote of each asset and currency, with the number of priced windows."""
    priced = quotes.where(F.col("price_crypto").isNotNull())
    # Window starts are unique per group, so max_by is exact; with fixed-width buffers it stays a
    # hash aggregation (a max over a struct would force a sort-based one).
    return priced.groupBy(*KEYS).agg(
        F.max("start_window").alias("start_window"),
        F.max_by("price_crypto", "start_window").alias("price_crypto"),
        F.count(F.lit(1)).alias("n_windows"),
    )


def late_bar_ticks(ticks: DataFrame, watermark: str = "2 minutes", window: str = "1 minute", span: str = "1 minute") -> DataFrame:
    """Ticks that a streaming quote job with this watermark would discard as late.

    ``prior_max`` is the newest event time among ticks received strictly earlier. A tick is late when
    its window end is at or before ``prior_max - watermark``.

    The running maximum over arrival order is computed per ``span`` of arrival time, so no task sees more than one
    span's ticks at once. Each span then adds the newest event time of all spans before it, from a table with one
    row per span.
    """
    lag_us = duration_seconds(watermark) * 1_000_000
    width = duration_seconds(window)
    timed = ticks.where(F.col("event_time").isNotNull() & F.col("received_at").isNotNull()).select(
        "msg_id", "pair", "received_at", "event_time", bin_start("received_at", span).alias("span"))
    earlier = Window.partitionBy("span").orderBy(F.unix_micros("received_at")).rangeBetween(Window.unboundedPreceding, -1)
    spans_before = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = timed.groupBy("span").agg(F.max("event_time").alias("newest")).select(
        "span", F.max("newest").over(spans_before).alias("carry"))
    prior = timed.withColumn("in_span", F.max("event_time").over(earlier)).join(carried, "span") \
        .withColumn("prior_max", F.greatest("in_span", "carry"))
    window_end = shift(bin_start("event_time", width), width)
    late = prior.where(F.unix_micros(window_end) <= F.unix_micros("prior_max") - F.lit(lag_us))
    lateness = F.floor((F.unix_micros("prior_max") - F.unix_micros("event_time")) / F.lit(1_000_000)).cast("long")
    return late.select("msg_id", "pair", "received_at", "event_time", "prior_max", lateness.alias("lateness_seconds"))
