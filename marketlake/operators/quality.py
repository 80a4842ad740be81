"""Data-quality reports over the landed feeds and the trade table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import checkpoint_root
from marketlake.functions.timebins import bin_start, duration_seconds, shift, utc_date

TRADE_FIELDS = ["document_id", "asset_id", "asset_type", "transaction_timestamp", "trade_type", "quantity", "ref_date"]


def repeated_trade_ids(trades: DataFrame) -> DataFrame:
    """Transaction ids found in two or more messages, with the number of distinct contents (NULL
    equal to NULL) and the first and last arrival. Needs ``received_at`` on the trade rows."""
    named = trades.where(F.col("transaction_id").isNotNull())
    agg = named.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*TRADE_FIELDS)).alias("n_versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return agg.where(F.col("n_rows") >= 2)


def feed_minute_coverage(ticks: DataFrame) -> DataFrame:
    """Bar feed health per asset, currency and UTC day: distinct messages, ticks, minutes with a tick
    and minutes with a usable close.

    The feed is read once; Spark evaluates the three distinct counts by expanding the narrow tick
    rows, which costs far less than reading and parsing the messages again.
    """
    timed = ticks.where(F.col("event_time").isNotNull())
    minute = bin_start("event_time", 60)
    return timed.groupBy("asset_id", "asset_type", utc_date("event_time").alias("day")).agg(
        F.count_distinct("msg_id").alias("n_messages"),
        F.count(F.lit(1)).alias("n_ticks"),
        F.count_distinct(minute).alias("n_minutes"),
        F.count_distinct(F.when(F.col("price_crypto").isNotNull(), minute)).alias("n_priced_minutes"),
    )


def trade_partition_counts(trades: DataFrame) -> DataFrame:
    """Rows per ``ref_date`` of the trade table (NULL is one partition), how many are filed under a
    date other than their timestamp's, and the time range they cover."""
    ts = F.col("transaction_timestamp")
    misfiled = ts.isNull() | ~utc_date(ts).eqNullSafe(F.col("ref_date"))
    return trades.groupBy("ref_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(misfiled).cast("long").alias("n_misfiled"),
        F.min(ts).alias("min_ts"),
        F.max(ts).alias("max_ts"),
    )


def bar_arrival_delay(ticks: DataFrame, watermark: str = "2 minutes", window: str = "1 minute") -> DataFrame:
    """Feed freshness per asset, currency and UTC day of the bar: how long after its minute started a
    tick arrived. Reports the tick count, approximate median and 95th percentile and the maximum delay
    in seconds, and how many ticks arrived after the streaming quote job could still use them had the
    feed been in order (after their window end plus the watermark delay)."""
    timed = ticks.where(F.col("event_time").isNotNull() & F.col("received_at").isNotNull())
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000)
    width = duration_seconds(window)
    closes = shift(shift(bin_start("event_time", width), width), duration_seconds(watermark))
    return timed.groupBy("asset_id", "asset_type", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.percentile_approx(delay, 0.5).alias("delay_p50_seconds"),
        F.percentile_approx(delay, 0.95).alias("delay_p95_seconds"),
        F.max(delay).alias("delay_max_seconds"),
        F.count_if(F.col("received_at") > closes).cast("long").alias("n_after_close"),
    )


def quote_gaps(ticks: DataFrame, max_silence: str = "10 minutes") -> DataFrame:
    """Minutes inside a pair's active sessions without a usable close, with the likely cause.

    A session goes on while a pair's tick minutes are at most ``max_silence`` apart. The cause is ``outage`` if no pair
    of the feed has a close in that minute, ``unpriced`` if the pair has ticks but none with a close, else ``quiet``.
    The pairs' minutes, about as many rows as there are quotes, are checkpointed, so the messages are read once.
    """
    checkpoint_root(ticks.sparkSession)
    minute_us = 60_000_000
    minutes = ticks.where(F.col("event_time").isNotNull()).groupBy(
        "asset_id", "asset_type", F.floor(F.unix_micros("event_time") / F.lit(minute_us)).alias("at")
    ).agg(F.count(F.lit(1)).alias("n_ticks"), F.count("price_crypto").alias("n_closes")).checkpoint()
    before = F.lag("at").over(Window.partitionBy("asset_id", "asset_type").orderBy("at"))
    silent = (F.col("at") - F.col("before")).between(2, duration_seconds(max_silence) // 60)
    own = F.struct("at", "n_ticks")
    missing = F.transform(F.sequence(F.col("before") + 1, F.col("at") - 1), lambda m: F.struct(m.alias("at"), F.lit(0).cast("long").alias("n_ticks")))
    none = F.array().cast("array<struct<at:bigint,n_ticks:bigint>>")
    gaps = minutes.withColumn("before", before).select(
        "asset_id", "asset_type",
        F.inline(F.concat(F.when(silent, missing).otherwise(none), F.when(F.col("n_closes") == 0, F.array(own)).otherwise(none))))
    priced = minutes.where(F.col("n_closes") > 0).groupBy("at").agg(F.count(F.lit(1)).alias("n_priced"))
    n_priced = F.coalesce("n_priced", F.lit(0))
    cause = F.when(n_priced == 0, "outage").when(F.col("n_ticks") > 0, "unpriced").otherwise("quiet")
    return gaps.join(priced, "at", "left").select(
        "asset_id", "asset_type", F.timestamp_micros(F.col("at") * minute_us).alias("minute"), "n_ticks",
        n_priced.alias("n_pairs_priced"), cause.alias("cause"))
