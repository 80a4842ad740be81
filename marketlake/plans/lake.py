"""Jobs over the lake's stored tables instead of the landed feeds.

``backfill_lake`` loads the three tables in batch (every window, not only closed ones, and every
trade and asset row); the pricing jobs then read the tables through the catalog, so date filters reach
the partitioned Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import session
from marketlake.functions.timebins import utc_date, utc_time
from marketlake.operators import clean_trades, messages, pricing
from marketlake.operators.quotes import latest_quotes
from marketlake.plans import inputs
from marketlake.sources import live_tables, tables
from marketlake.sources.feeds import read_feed, stream_feed
from marketlake.streaming import refresh


def backfill_lake(spark: SparkSession, folder: str, database: str, location: str) -> dict[str, str]:
    """Create the lake's tables if missing and append the quotes, trades and asset rows derived from
    a folder of landed feeds, one write per table. Returns the table names."""
    inputs.prepare(spark)
    created = tables.create_tables(spark, database, location)
    quote_columns = spark.table(created[tables.QUOTE_TABLE]).columns
    tables.append(inputs.minute_quotes(spark, folder).select(*quote_columns), created[tables.QUOTE_TABLE])
    tables.append(messages.trade_rows(read_feed(spark, folder, inputs.TRADE_FEED)), created[tables.TRADE_TABLE])
    tables.append(inputs.asset_rows(spark, folder), created[tables.ASSET_TABLE])
    return created


def priced_trades_from_lake(spark: SparkSession, database: str, bounds: str = "closed",
                            assets_rule: str = "latest_per_asset") -> DataFrame:
    """Priced trades from the stored trade, quote and asset tables."""
    inputs.prepare(spark)
    t, q, a = (spark.table(f"{database}.{n}") for n in (tables.TRADE_TABLE, tables.QUOTE_TABLE, tables.ASSET_TABLE))
    return pricing.priced_trades(t, q, a, bounds, assets_rule)


def priced_trades_for_day_from_lake(spark: SparkSession, database: str, day: dt.date) -> DataFrame:
    """Priced trades of one UTC day from the stored tables. Quotes are cut by their ``ref_date``
    partition (the window's own date, so the previous day's last minute is kept as well), which
    prunes the quote table to two partitions. Trades are cut by their timestamp, never by the
    ``ref_date`` they were filed under; the timestamp filter reaches the Parquet scan."""
    inputs.prepare(spark)
    start = dt.datetime.combine(day, dt.time())
    trades = spark.table(f"{database}.{tables.TRADE_TABLE}").where(
        (F.col("transaction_timestamp") >= utc_time(start)) & (F.col("transaction_timestamp") < utc_time(start + dt.timedelta(days=1)))
    )
    quotes = spark.table(f"{database}.{tables.QUOTE_TABLE}").where(
        F.col("ref_date").between(F.lit(day - dt.timedelta(days=1)), F.lit(day))
        & (F.col("start_window") >= utc_time(start - dt.timedelta(minutes=1)))
    )
    assets = spark.table(f"{database}.{tables.ASSET_TABLE}")
    priced = pricing.priced_trades(trades, quotes, assets)
    return priced.where(utc_date("transaction_timestamp") == F.lit(day))


def refresh_lake(spark: SparkSession, folder: str, lake: tuple[str, str]) -> DataFrame:
    """Bring a lake, given as a database and its location, up to date with the feeds landed in a folder, and return
    what each delivery so far appended and dropped. New files in the folder are one delivery per feed and call."""
    inputs.prepare(spark)
    refresh.refresh(spark, lake, {
        "quotes": stream_feed(spark, folder, inputs.BAR_FEED), "trades": stream_feed(spark, folder, inputs.TRADE_FEED),
        "assets": stream_feed(spark, folder, inputs.ICON_LOADS, columns=inputs.ICON_COLUMNS)})
    return refresh.delivery_report(spark, lake)


SILVER_DDL = ("transaction_id BIGINT, document_id STRING, asset_id STRING, asset_type STRING, transaction_timestamp TIMESTAMP, "
              "trade_type STRING, quantity INT, n_messages BIGINT, ref_date DATE")
UNUSABLE_DDL = "msg_id BIGINT, received_at TIMESTAMP, reason STRING"


def silver_trades(spark: SparkSession, folder: str, lake: tuple[str, str] | None = None) -> DataFrame:
    """Build the table ``silver_trades`` of a lake, one clean row per trade, and return it. Messages of no use go to
    ``unusable_trades`` with the reason. The feed is decoded once for both. Another run over the same messages leaves
    both tables the same; without ``lake`` each run fills a new one."""
    inputs.prepare(spark)
    database, location = lake or (session.run_database("silver"), session.run_folder(spark, "silver"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    silver = live_tables.create(spark, f"{database}.silver_trades", SILVER_DDL, f"{location}/silver_trades", "ref_date")
    unusable = live_tables.create(spark, f"{database}.unusable_trades", UNUSABLE_DDL, f"{location}/unusable_trades")
    judged = session.run_folder(spark, "judged_trades")
    clean_trades.judged_trades(inputs.trades(spark, folder, with_received_at=True)).write.parquet(judged)
    judged = spark.read.parquet(judged)
    # The whole feed is one delivery, which each run replaces.
    live_tables.append(spark, unusable, judged.where("reason IS NOT NULL"), 1)
    live_tables.append(spark, silver, clean_trades.first_arrivals(judged.where("reason IS NULL")), 1)
    return spark.table(silver).select(*(c for c in spark.table(silver).columns if c != "n_messages"), "n_messages")


def trader_profit(spark: SparkSession, folder: str) -> DataFrame:
    """What each trader earned and still holds per quote currency, valued at the last known quotes."""
    inputs.prepare(spark)
    judged = clean_trades.judged_trades(inputs.trades(spark, folder, with_received_at=True))
    quotes = inputs.minute_quotes(spark, folder)
    return clean_trades.trader_profit(clean_trades.first_arrivals(judged.where("reason IS NULL")), quotes, latest_quotes(quotes))


def stored_priced_trades(spark: SparkSession, folder: str, lake: tuple[str, str] | None = None) -> DataFrame:
    """Bring the stored tables up to date with the landed feeds and return the permanent priced-trade view over them.

    Each call appends what is new to all three tables. The view reads only the tables, so rows appended later show
    whenever it is read. ``lake`` is a database and its location; without it each call fills a new one.
    """
    lake = lake or (session.run_database("stored_trades"), session.run_folder(spark, "stored_trades"))
    refresh_lake(spark, folder, lake)
    trades, quotes, assets = (f"{lake[0]}.{name}" for name in (tables.TRADE_TABLE, tables.QUOTE_TABLE, tables.ASSET_TABLE))
    return tables.create_trade_view_sql(spark, trades, quotes, assets, f"{lake[0]}.{tables.TRADE_VIEW}")
