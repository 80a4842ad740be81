"""Clean trades: one row per trade from the messages as they came, and what each trader made of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.timebins import bin_start, utc_date

MONEY = "decimal(24,10)"  # products with a quantity and their sums stay exact


def judged_trades(records: DataFrame) -> DataFrame:
    """Trade records (with ``received_at``) with ``trade_type`` in capitals and without surrounding spaces, and
    ``reason``: why the message is of no use, or NULL."""
    side = F.translate(F.trim("trade_type"), "buysel", "BUYSEL")
    return records.withColumn("trade_type", side).withColumn(
        "reason",
        F.when(F.col("transaction_id").isNull(), "no_transaction_id")
        .when(F.col("transaction_timestamp").isNull(), "bad_timestamp")
        .when(~F.coalesce(F.col("trade_type").isin("BUY", "SELL"), F.lit(False)), "bad_side")
        .when(F.col("quantity").isNull(), "no_quantity"))


def first_arrivals(usable: DataFrame) -> DataFrame:
    """One row per ``transaction_id``, from its message that was received first, with the number of its messages.

    ``ref_date`` is the trade's own date. The choice is a minimum, so a trade sent any number of times is reduced where
    its messages are read.
    """
    fields = ["document_id", "asset_id", "asset_type", "transaction_timestamp", "trade_type", "quantity"]
    first = F.min(F.struct("received_at", "msg_id", *fields)).alias("first")
    return usable.groupBy("transaction_id").agg(first, F.count("*").alias("n_messages")).select(
        "transaction_id", *(f"first.{f}" for f in fields), utc_date("first.transaction_timestamp").alias("ref_date"), "n_messages")


def trader_profit(trades: DataFrame, quotes: DataFrame, latest: DataFrame) -> DataFrame:
    """What each trader earned and still holds, per quote currency, from clean trades, their minutes' quotes and the
    latest quote of each pair.

    Trades without a price only count in ``n_unpriced``. Holdings may be negative. A trader or currency that is NULL is
    a group like others. Trades are first summed per trader and pair, so only positions meet the latest quotes.
    """
    pair = ["asset_id", "asset_type"]
    priced = trades.withColumn("start_window", bin_start("transaction_timestamp", "1 minute")) \
        .join(quotes.select(*pair, "start_window", F.col("price_crypto").cast(MONEY).alias("price")), [*pair, "start_window"], "left")
    bought, has_price = F.col("trade_type") == "BUY", F.col("price").isNotNull()
    value = F.col("price") * F.col("quantity")
    positions = priced.groupBy("document_id", *pair).agg(
        F.count_if(has_price).alias("n_trades"), F.count_if(~has_price).alias("n_unpriced"),
        F.sum(F.when(bought, value)).alias("buy"), F.sum(F.when(~bought, value)).alias("sell"),
        F.sum(F.when(has_price, F.when(bought, F.col("quantity")).otherwise(-F.col("quantity")))).alias("held"))
    valued = positions.join(latest.select(*pair, F.col("price_crypto").cast(MONEY).alias("last_price")), pair, "left")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("decimal(34,10)")  # leaves room to add them without rounding
    sums = valued.groupBy("document_id", "asset_type").agg(
        F.sum("n_trades").alias("n_trades"), F.sum("n_unpriced").alias("n_unpriced"), total("buy").alias("buy_value"),
        total("sell").alias("sell_value"), total(F.col("last_price") * F.col("held").cast("decimal(13,0)")).alias("holdings_value"))
    values = ["buy_value", "sell_value", "holdings_value", "profit"]
    return sums.withColumn("profit", F.col("sell_value") - F.col("buy_value") + F.col("holdings_value")).select(
        "document_id", "asset_type", "n_trades", "n_unpriced", *(F.round(v, 6).cast("double").alias(v) for v in values))
