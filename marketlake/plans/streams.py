"""Streaming jobs run over a landed folder until idle, each returning what its sink holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas, session
from marketlake.functions.timebins import duration_seconds
from marketlake.operators import messages, price_board
from marketlake.operators import quotes as quote_ops
from marketlake.operators.assets import latest_per_asset
from marketlake.operators.pricing import asset_side
from marketlake.plans import inputs
from marketlake.sources import live_tables, tables
from marketlake.sources.feeds import stream_feed
from marketlake.streaming import jobs

# Jobs run here process everything landed and stop; production streams use the minute and
# ten-second triggers of marketlake.streaming.jobs.
UNTIL_IDLE = {"availableNow": True}
PROGRESS_TABLE = "quote_stream_progress"


def _lake(spark: SparkSession, job: str, lake: tuple[str, str] | None) -> tuple[str, str]:
    """The given database and location, or new ones for this run alone."""
    database, location = lake or (session.run_database(job), session.run_folder(spark, job))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    return database, location


def _fill_quotes(spark: SparkSession, feed: DataFrame, database: str, location: str) -> str:
    table = f"{database}.{tables.QUOTE_TABLE}"
    query = jobs.start_quote_table(spark, feed, table, f"{location}/{tables.QUOTE_TABLE}", f"{location}/_checkpoints/quotes",
                                   UNTIL_IDLE)
    jobs.run_recorded(spark, query, f"{database}.{PROGRESS_TABLE}")
    spark.catalog.refreshTable(table)
    return table


def quote_table_stream(spark: SparkSession, folder: str, lake: tuple[str, str] | None = None,
                       feed: DataFrame | None = None) -> DataFrame:
    """Stream the bar feed into the minute quote table and return the table.

    With ``lake``, a database and its location, every call goes on where the last one stopped: it reads only new
    messages and appends to the same table. Without it, each call fills a table of its own. ``feed`` replaces the
    landed messages, for example by :func:`marketlake.sources.feeds.read_topic`. What each micro-batch dropped as
    late is appended to the table ``quote_stream_progress`` of the same database.
    """
    inputs.prepare(spark)
    database, location = _lake(spark, "quote_stream", lake)
    feed = stream_feed(spark, folder, inputs.BAR_FEED) if feed is None else feed
    return spark.table(_fill_quotes(spark, feed, database, location))


def trade_table_stream(spark: SparkSession, folder: str, lake: tuple[str, str] | None = None,
                       feed: DataFrame | None = None) -> DataFrame:
    """Stream the trade feed into the date-partitioned trade table and return the table. ``lake`` and ``feed`` are
    as in :func:`quote_table_stream`."""
    inputs.prepare(spark)
    database, location = _lake(spark, "trade_stream", lake)
    table = f"{database}.{tables.TRADE_TABLE}"
    feed = stream_feed(spark, folder, inputs.TRADE_FEED) if feed is None else feed
    jobs.run_until_idle(jobs.start_trade_table(spark, feed, table, f"{location}/{tables.TRADE_TABLE}",
                                               f"{location}/_checkpoints/trades", UNTIL_IDLE))
    spark.catalog.refreshTable(table)
    return spark.table(table)


def serving_index_stream(spark: SparkSession, folder: str, lake: tuple[str, str] | None = None) -> DataFrame:
    """Stream the bar feed into serving documents and return each document once. ``lake`` is as in
    :func:`quote_table_stream`."""
    inputs.prepare(spark)
    _, location = _lake(spark, "serving_stream", lake)
    quotes = jobs.quote_stream(stream_feed(spark, folder, inputs.BAR_FEED))
    q = jobs.start_serving(quotes, f"{location}/serving", f"{location}/_checkpoints/serving", UNTIL_IDLE)
    jobs.run_until_idle(q)
    return read_documents(spark, f"{location}/serving")


def live_trade_volume(spark: SparkSession, folder: str, lake: tuple[str, str] | None = None) -> DataFrame:
    """Follow both feeds, append each pair's buy and sell volume to a stored table once its minute is complete, and
    return that table. What came too late is reported batch by batch in ``volume_stream_progress``. ``lake`` is as in
    :func:`quote_table_stream`."""
    inputs.prepare(spark)
    database, location = _lake(spark, "live_volume", lake)
    table = tables.create_table(spark, f"{database}.trade_volume", schemas.VOLUME_TABLE_DDL, f"{location}/trade_volume")
    volume = jobs.volume_stream(stream_feed(spark, folder, inputs.BAR_FEED), stream_feed(spark, folder, inputs.TRADE_FEED),
                                asset_side(inputs.asset_rows(spark, folder)))
    query = volume.writeStream.outputMode("append").option("checkpointLocation", f"{location}/_checkpoints/volume") \
        .trigger(**UNTIL_IDLE).toTable(table)
    jobs.run_recorded(spark, query, f"{database}.volume_stream_progress")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def live_price_board(spark: SparkSession, folder: str, lake: tuple[str, str] | None = None, feed: DataFrame | None = None) -> DataFrame:
    """Follow the bar feed and keep one document per pair with its newest price, icon, 24-hour range and change.

    The stream writes a new version of each document that changes. The newest versions then replace the table ``price_board``
    in one step, so readers see the board before or after it. If a run stops in between, the next one posts what is missing. ``lake`` and ``feed`` are as in :func:`quote_table_stream`.
    """
    inputs.prepare(spark)
    database, location = _lake(spark, "price_board", lake)
    feed = stream_feed(spark, folder, inputs.BAR_FEED) if feed is None else feed
    versions = f"{location}/price_board_versions"
    jobs.run_until_idle(jobs.start_price_board(messages.bar_ticks(feed), versions, f"{location}/_checkpoints/price_board", UNTIL_IDLE))
    table = live_tables.create(spark, f"{database}.price_board", price_board.UPDATE_DDL, f"{location}/price_board")
    written = spark.read.schema(price_board.UPDATE_DDL).parquet(versions)
    live_tables.rewrite(spark, table, price_board.newest_documents(spark.table(table), written), [None], 0)
    return price_board.price_board(spark.table(table), latest_per_asset(inputs.asset_rows(spark, folder)))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Serving documents as stored. A sink without document ids may repeat a retried batch's
    documents; repeats are identical, so each is counted once."""
    return spark.read.parquet(path).select("asset_id", "asset_type", "start_window", "price_crypto", "ref_date").dropDuplicates()


def bar_stream_fanout(spark: SparkSession, folder: str, lake: tuple[str, str] | None = None) -> DataFrame:
    """One bar stream feeding the quote table and the serving documents; returns the serving documents.

    The feed is read, decoded and aggregated once, into the table. The documents follow the rows appended to the
    table, with a checkpoint of their own, so either output can stop and resume without changing the other.
    ``lake`` is as in :func:`quote_table_stream`.
    """
    inputs.prepare(spark)
    database, location = _lake(spark, "bar_fanout", lake)
    table = _fill_quotes(spark, stream_feed(spark, folder, inputs.BAR_FEED), database, location)
    appended = jobs.stored_quotes(spark, table, f"{location}/{tables.QUOTE_TABLE}")
    jobs.run_until_idle(jobs.start_serving(appended, f"{location}/serving", f"{location}/_checkpoints/serving", UNTIL_IDLE))
    return read_documents(spark, f"{location}/serving")


def stream_batch_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the streaming quote table with batch quotes: every quote the stream wrote, against
    the batch minute quotes of the windows the stream has closed (end at most the newest tick time
    minus the watermark delay). Returns the rows found on one side only, labelled ``stream_only`` or
    ``batch_only``; with the whole feed available at once the result is empty."""
    streamed = quote_table_stream(spark, folder)
    ticks = inputs.ticks(spark, folder)
    newest = ticks.select(F.max("event_time")).scalar()
    batch = quote_ops.minute_quotes(ticks)
    delay = duration_seconds(jobs.WATERMARK) * 1_000_000
    closed = batch.where(F.unix_micros("end_window") <= F.unix_micros(F.lit(newest)) - F.lit(delay))
    cols = streamed.columns
    stream_only = streamed.select(*cols).exceptAll(closed.select(*cols)).withColumn("side", F.lit("stream_only"))
    batch_only = closed.select(*cols).exceptAll(streamed.select(*cols)).withColumn("side", F.lit("batch_only"))
    return stream_only.unionByName(batch_only)
