"""The derived inputs most jobs share, built from a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake import session
from marketlake.operators import assets, messages, quotes
from marketlake.sources.feeds import read_feed, read_table

BAR_FEED = "bar_feed"
TRADE_FEED = "trade_feed"
ICON_LOADS = "icon_loads"
ICON_COLUMNS = ["load_id", "requested_at", "status_code", "body"]


def prepare(spark: SparkSession) -> SparkSession:
    return session.configure(spark)


def ticks(spark: SparkSession, folder: str) -> DataFrame:
    return messages.bar_ticks(read_feed(spark, folder, BAR_FEED))


def trades(spark: SparkSession, folder: str, with_received_at: bool = False) -> DataFrame:
    return messages.trade_records(read_feed(spark, folder, TRADE_FEED), with_received_at)


def minute_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return quotes.minute_quotes(ticks(spark, folder))


def icon_loads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ICON_LOADS, ICON_COLUMNS)


def asset_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The asset history as a load of every icon page would append it."""
    return assets.load_assets(icon_loads(spark, folder))
