"""Jobs for investors and analysts over the landed feeds."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from marketlake import session
from marketlake.operators import clean_trades, investing, traders
from marketlake.plans import inputs
from marketlake.sources import live_tables

SECRET_CONF = "spark.marketlake.pseudonym.secret"
SHARED_DDL = ("transaction_id BIGINT, trader STRING, asset_id STRING, asset_type STRING, transaction_timestamp TIMESTAMP, "
              "trade_type STRING, quantity INT, ref_date DATE")
TURNOVER_DDL = "asset_id STRING, n_trades BIGINT, n_unconverted BIGINT, turnover_usd DOUBLE, day DATE"


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, written to shared storage once for several readers."""
    folder = session.run_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _clean_trades(spark: SparkSession, folder: str) -> DataFrame:
    judged = clean_trades.judged_trades(inputs.trades(spark, folder, with_received_at=True))
    return clean_trades.first_arrivals(judged.where("reason IS NULL"))


def _table(spark: SparkSession, lake: tuple[str, str] | None, name: str, ddl: str, partition: str) -> str:
    """A table of a lake, given as a database and its location; of a new lake if there is none."""
    database, location = lake or (session.run_database(name), session.run_folder(spark, name))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    return live_tables.create(spark, f"{database}.{name}", ddl, f"{location}/{name}", partition)


def asset_comovement(spark: SparkSession, folder: str) -> DataFrame:
    """How closely every two assets quoted in US dollars move together from minute to minute."""
    inputs.prepare(spark)
    return investing.comovement(_stored(investing.minute_returns(inputs.minute_quotes(spark, folder)), "minute_returns"))


def price_move_trading(spark: SparkSession, folder: str, min_change: float = 0.01) -> DataFrame:
    """Every strong rise and fall of a pair, with the trades made meanwhile."""
    inputs.prepare(spark)
    moves = _stored(investing.price_moves(inputs.minute_quotes(spark, folder), min_change), "price_moves")
    return investing.move_trading(moves, _clean_trades(spark, folder))


def daily_usd_turnover(spark: SparkSession, folder: str, lake: tuple[str, str] | None = None) -> DataFrame:
    """Build the gold table ``daily_usd_turnover``, partitioned by day, and return it. Another run replaces the days that it has
    trades of, and readers see a day's old rows until its new ones are complete."""
    inputs.prepare(spark)
    quotes = _stored(inputs.minute_quotes(spark, folder), "turnover_quotes")
    rows = _stored(investing.daily_usd_turnover(_clean_trades(spark, folder), quotes), "turnover")
    table = _table(spark, lake, "daily_usd_turnover", TURNOVER_DDL, "day")
    live_tables.rewrite(spark, table, rows, [r.day for r in rows.select("day").distinct().collect()], 1)
    return spark.table(table).select("asset_id", "day", "n_trades", "n_unconverted", "turnover_usd")


def active_traders_by_period(spark: SparkSession, folder: str, lake: tuple[str, str] | None = None, delivery: int = 1) -> DataFrame:
    """How many traders each pair attracted in the week up to each of its dates, and since the start.

    Adds the folder's trades to the table ``trader_summaries`` as one delivery, then answers from that table alone. Repeating a
    delivery replaces it; late trades that come with a later one count on their own dates.
    """
    inputs.prepare(spark)
    table = _table(spark, lake, "trader_summaries", traders.SUMMARY_DDL, "day")
    live_tables.append(spark, table, traders.daily_summaries(inputs.trades(spark, folder)), delivery)
    return traders.active_traders(traders.merged_summaries(spark.table(table)))


def shareable_trades(spark: SparkSession, folder: str, secret: str | None = None, lake: tuple[str, str] | None = None) -> DataFrame:
    """Build the table ``shareable_trades``: the clean trades with a pseudonym for each trader.

    The secret is the argument or the setting ``spark.marketlake.pseudonym.secret``. Without either, a random one is drawn that
    lasts as long as the session: such pseudonyms can't be matched with those of other sessions.
    """
    inputs.prepare(spark)
    secret = secret or spark.conf.get(SECRET_CONF, None)
    if not secret:
        secret = secrets.token_hex(32)
        spark.conf.set(SECRET_CONF, secret)
    table = _table(spark, lake, "shareable_trades", SHARED_DDL, "ref_date")
    trades = _clean_trades(spark, folder)
    live_tables.append(spark, table, trades.withColumn("trader", traders.pseudonym(trades["document_id"], secret)), 1)
    return spark.table(table)
