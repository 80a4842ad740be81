"""Buy and sell activity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import volume
from marketlake.plans import inputs
from marketlake.plans.pricing import priced_trades_half_open


def buy_sell_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Trades, quantity and value per pair, side and minute, over end-exclusive pricing."""
    return volume.trade_volume(priced_trades_half_open(spark, folder, with_window=True))


def daily_trade_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Trades, quantity, value and distinct traders per pair, side and day."""
    return volume.daily_trade_volume(priced_trades_half_open(spark, folder))


def distinct_traders_per_asset_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct traders per asset, currency and day."""
    inputs.prepare(spark)
    return volume.distinct_traders(inputs.trades(spark, folder))


def trader_daily_value(spark: SparkSession, folder: str) -> DataFrame:
    """What each trader bought and sold per day and quote currency, over end-exclusive pricing."""
    return volume.trader_value(priced_trades_half_open(spark, folder))
