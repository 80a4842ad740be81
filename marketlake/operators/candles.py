"""Daily candles from the full price bars.

A minute's bar is polled many times while it changes, so only its last version counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import decoding as D
from marketlake.functions.timebins import bin_start, utc_date


def last_bars(feed: DataFrame) -> DataFrame:
    """The last version of each pair's minute bar: ``pair, minute, bar``.

    Messages follow each other by ``received_at``, then ``msg_id``. One sent again with the same text counts where it
    first arrived, so a late repeat never replaces a newer bar. Repeats are told by a digest of the text, which is
    cheaper to shuffle than the text.
    """
    text = D.message_text(F.col("value"))
    bars = feed.select(F.struct("received_at", "msg_id").alias("place"), F.sha2(text, 256).alias("message"),
                       F.explode(D.parse_full_bar_message(text)["bars"]).alias("pair", "bar"))
    timed = bars.select("pair", bin_start(D.iso_timestamp(F.col("bar.t")), "1 minute").alias("minute"), "message", "place", "bar") \
        .where(F.col("minute").isNotNull())
    versions = timed.groupBy("pair", "minute", "message").agg(F.min("place").alias("place"), F.min("bar").alias("bar"))
    return versions.groupBy("pair", "minute").agg(F.max_by("bar", "place").alias("bar"))


def daily_candles(bars: DataFrame) -> DataFrame:
    """Open, high, low, close, volume, trade count and volume-weighted price per pair and UTC day. Missing values are
    passed over; a measure without any value is NULL."""
    known = lambda name: F.when(F.col(f"bar.{name}").isNotNull(), F.col("minute"))
    weight = F.sum(F.when(F.col("bar.vw").isNotNull(), F.col("bar.v")))
    return bars.groupBy("pair", utc_date("minute").alias("day")).agg(
        F.count(F.lit(1)).alias("n_minutes"),
        F.min_by("bar.o", known("o")).alias("open"),
        F.max("bar.h").alias("high"),
        F.min("bar.l").alias("low"),
        F.max_by("bar.c", known("c")).alias("close"),
        F.sum("bar.v").alias("volume"),
        F.sum("bar.n").alias("n_trades"),
        F.when(weight != 0, F.sum(F.col("bar.vw") * F.col("bar.v")) / weight).alias("vwap"),
    )
