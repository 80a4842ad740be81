"""Jobs that price trades against minute quotes and attach the asset icon."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.timebins import utc_date
from marketlake.operators import assets as asset_ops
from marketlake.operators import pricing, quotes
from marketlake.plans import inputs
from marketlake.sources import tables

MATCH_COLUMNS = [
    "msg_id", "transaction_id", "document_id", "asset_id", "asset_type", "transaction_timestamp",
    "trade_type", "quantity", "start_window", "price_crypto",
]


def _matches(spark: SparkSession, folder: str, bounds: str) -> DataFrame:
    inputs.prepare(spark)
    m = pricing.match_quotes(inputs.trades(spark, folder), inputs.minute_quotes(spark, folder), bounds)
    return m.select(*MATCH_COLUMNS)


def trade_quote_matches_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Trades joined to the quotes whose window includes them, both ends included."""
    return _matches(spark, folder, "closed")


def trade_quote_matches_half_open(spark: SparkSession, folder: str) -> DataFrame:
    """Trades joined to the one quote whose window holds them, end excluded."""
    return _matches(spark, folder, "half_open")


def _priced(spark: SparkSession, folder: str, bounds: str, rule: str, with_window: bool = False) -> DataFrame:
    inputs.prepare(spark)
    return pricing.priced_trades(
        inputs.trades(spark, folder), inputs.minute_quotes(spark, folder), inputs.asset_rows(spark, folder),
        bounds, rule, with_window=with_window,
    )


def priced_trade_view(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship: every trade priced with the quote of its minute (both window ends included) and
    the asset's newest icon, registered as the ``crypto_trader_view`` view over the three inputs."""
    inputs.prepare(spark)
    inputs.trades(spark, folder).createOrReplaceTempView(tables.TRADE_TABLE)
    inputs.minute_quotes(spark, folder).createOrReplaceTempView(tables.QUOTE_TABLE)
    inputs.asset_rows(spark, folder).createOrReplaceTempView(tables.ASSET_TABLE)
    return tables.create_trade_view_sql(
        spark, tables.TRADE_TABLE, tables.QUOTE_TABLE, tables.ASSET_TABLE, tables.TRADE_VIEW,
        "closed", "latest_per_asset", temporary=True,
    )


def priced_trades_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Priced trades joined to every asset row of the newest load day."""
    return _priced(spark, folder, "closed", "latest_day")


def priced_trades_half_open(spark: SparkSession, folder: str, with_window: bool = False) -> DataFrame:
    """Priced trades with end-exclusive windows: each trade priced at most once."""
    return _priced(spark, folder, "half_open", "latest_per_asset", with_window)


def priced_trades_half_open_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    """End-exclusive windows and every asset row of the newest load day."""
    return _priced(spark, folder, "half_open", "latest_day")


def priced_trades_for_day(spark: SparkSession, folder: str, day: dt.date = dt.date(2024, 5, 12)) -> DataFrame:
    """Priced trades of one UTC calendar day.

    Trades are kept by their timestamp's date (never by ``ref_date``) and quotes are restricted before
    aggregation to ticks whose minute can match them: from the previous day's last minute (a trade at
    00:00:00 also matches it) to the end of the day.
    """
    inputs.prepare(spark)
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    trades = inputs.trades(spark, folder).where(utc_date("transaction_timestamp") == F.lit(day))
    ticks = quotes.ticks_for_windows(inputs.ticks(spark, folder), start - dt.timedelta(minutes=1), end)
    return pricing.priced_trades(trades, quotes.minute_quotes(ticks), inputs.asset_rows(spark, folder))


def unpriced_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades the priced-trade view drops, with the reason."""
    inputs.prepare(spark)
    return pricing.unpriced_trades(
        inputs.trades(spark, folder), inputs.minute_quotes(spark, folder), inputs.asset_rows(spark, folder)
    )


def pricing_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of trades that receive a price, per asset, currency and day."""
    inputs.prepare(spark)
    return pricing.pricing_coverage(
        inputs.trades(spark, folder), inputs.minute_quotes(spark, folder), inputs.asset_rows(spark, folder)
    )


def double_matched_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades on a minute boundary that the closed join prices twice."""
    return pricing.double_matched_trades(_matches(spark, folder, "closed"))


def assets_missing_latest_load(spark: SparkSession, folder: str) -> DataFrame:
    """Assets absent from the newest icon load and the trade matches the newest-day view loses."""
    inputs.prepare(spark)
    missing = asset_ops.missing_from_latest_load(inputs.asset_rows(spark, folder))
    # Only trades of missing assets are priced: the missing set is a slice of the asset dimension,
    # broadcast after a size check, so the quote join sees a fraction of the trade feed.
    trades = inputs.trades(spark, folder).join(missing.select("asset_id"), "asset_id", "left_semi")
    matches = pricing.match_quotes(trades, inputs.minute_quotes(spark, folder), "closed")
    return asset_ops.assets_missing_latest_load(missing, matches)
