"""Buy and sell activity of priced trades.

Sums of value must run over end-exclusive (half-open) pricing, where each trade has at most one
quote; the closed join counts boundary trades twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.timebins import utc_date

SIDE_KEYS = ["asset_id", "asset_type", "trade_type"]


def _activity():
    return [
        F.count(F.lit(1)).alias("n_trades"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        F.sum("total_price_transaction").alias("total_value"),
    ]


def trade_volume(priced: DataFrame) -> DataFrame:
    """Trade count, quantity and value per asset, currency, side (as written) and quote window. Grouping on the
    ``start_window`` that the quotes were joined on lets Spark reuse that join's partitioning."""
    return priced.groupBy(*SIDE_KEYS, "start_window").agg(*_activity())


def daily_trade_volume(priced: DataFrame) -> DataFrame:
    """Activity per asset, currency, side and UTC day, with the number of distinct traders."""
    return priced.groupBy(*SIDE_KEYS, utc_date("transaction_timestamp").alias("day")).agg(
        *_activity(), F.count_distinct("document_id").alias("n_traders")
    )


def distinct_traders(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct traders per asset, currency and UTC day, with the exact trade count.

    A HyperLogLog++ sketch per group merges map-side, so a hot asset's day never gathers its trader
    ids in one place; ``rsd`` is the sketch's relative standard deviation.
    """
    timed = trades.where(F.col("transaction_timestamp").isNotNull())
    return timed.groupBy("asset_id", "asset_type", utc_date("transaction_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.approx_count_distinct("document_id", rsd).cast("long").alias("n_traders_approx"),
    )


def trader_value(priced: DataFrame) -> DataFrame:
    """Count and value of each trader's trades per quote currency, side (as written) and UTC day. Values in different
    currencies are never added."""
    return priced.groupBy("document_id", "asset_type", "trade_type", utc_date("transaction_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_trades"), F.sum("total_price_transaction").alias("total_value")
    )
