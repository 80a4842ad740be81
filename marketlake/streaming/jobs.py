"""Streaming ingest of the two topics.

* Quotes: bar messages -> ticks -> watermarked one-minute maxima, appended to the quote table once
  each window closes (append mode). Ticks for windows the watermark has passed are dropped; the
  count is reported per batch from the query's progress.
* Trades: trade messages -> typed rows, appended to the trade table with no state at all.
* Serving documents: the quote stream rendered as dashboard documents, written to a serving sink.

Each query has its own checkpoint, which holds its source offsets and aggregation state, so it resumes
after a stop without losing or repeating windows or messages, and two queries over one topic progress
independently. Production triggers are a minute for quotes and ten seconds for trades; pass
``{"availableNow": True}`` to process everything available and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake import schemas
from marketlake.operators import messages, price_board, quotes
from marketlake.sources import tables

QUOTE_TRIGGER = {"processingTime": "1 minute"}
TRADE_TRIGGER = {"processingTime": "10 seconds"}
SERVING_TRIGGER = {"processingTime": "1 minute"}
WATERMARK = "2 minutes"
WINDOW = "1 minute"


def quote_stream(feed: DataFrame, window: str = WINDOW, watermark: str = WATERMARK, ref_date="event") -> DataFrame:
    """Streaming quotes from a streaming bar feed (``msg_id, received_at, value``)."""
    return quotes.streaming_quotes(messages.bar_ticks(feed), window, watermark, ref_date)


def trade_stream(feed: DataFrame, watermark: str | None = None) -> DataFrame:
    """Streaming trade-table rows from a streaming trade feed. A watermark, if given, feeds no state
    and so drops nothing: late and repeated trades are all kept."""
    rows = messages.trade_rows(feed)
    return rows.withWatermark("transaction_timestamp", watermark) if watermark else rows


def _start(df: DataFrame, checkpoint: str, trigger: dict, table: str | None = None, path: str | None = None,
           fmt: str = "parquet", partition: str | None = None, options: dict | None = None,
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    if partition:
        writer = writer.partitionBy(partition)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if table:
        return writer.toTable(table)
    return writer.format(fmt).start(path)


def start_quote_table(spark: SparkSession, feed: DataFrame, table: str, location: str, checkpoint: str,
                      trigger: dict = QUOTE_TRIGGER) -> StreamingQuery:
    """Create the quote table (partitioned by ``ref_date``) if missing and stream quotes into it."""
    tables.create_table(spark, table, schemas.QUOTE_TABLE_DDL, location, "ref_date")
    return _start(quote_stream(feed), checkpoint, trigger, table=table, partition="ref_date")


def stored_quotes(spark: SparkSession, table: str, location: str) -> DataFrame:
    """The quote table as a stream of the rows appended to it, so that further outputs need not read, decode and
    aggregate the feed again. Rows of unfinished or repeated writes are left out."""
    return spark.readStream.schema(spark.table(table).schema).parquet(location)


def start_trade_table(spark: SparkSession, feed: DataFrame, table: str, location: str, checkpoint: str,
                      trigger: dict = TRADE_TRIGGER, watermark: str | None = None) -> StreamingQuery:
    """Create the trade table (partitioned by ``ref_date``; NULL dates get their own partition) if
    missing and stream every trade message into it."""
    tables.create_table(spark, table, schemas.TRADE_TABLE_DDL, location, "ref_date")
    return _start(trade_stream(feed, watermark), checkpoint, trigger, table=table, partition="ref_date")


def start_serving(quote_df: DataFrame, destination: str, checkpoint: str, trigger: dict = SERVING_TRIGGER,
                  fmt: str = "parquet", options: dict | None = None) -> StreamingQuery:
    """Stream serving documents of a streaming quote DataFrame into a serving sink: Parquet files at
    ``destination`` by default, or a search-index connector given by ``fmt`` and ``options``."""
    return _start(quotes.serving_documents(quote_df), checkpoint, trigger, path=destination, fmt=fmt, options=options)


def start_price_board(ticks: DataFrame, destination: str, checkpoint: str, trigger: dict = SERVING_TRIGGER,
                      retention: str = "30d") -> StreamingQuery:
    """Stream new versions of the price board's documents to Parquet files. Versions older than ``retention`` are
    forgotten, so they must have been posted to the board by then."""
    return _start(price_board.board_updates(ticks), checkpoint, trigger, path=destination, options={"retention": retention})


def volume_stream(bars: DataFrame, trades: DataFrame, assets: DataFrame) -> DataFrame:
    """Buy and sell volume of priced trades per pair, side and minute, from streams of bar and trade messages.

    Each side is first reduced to minutes, then quotes and trades of a minute are joined. A minute is complete, and
    leaves the state, once both feeds are two minutes past its end; what comes later is dropped. Only trades of known
    ``assets``, a table with each asset once, count.
    """
    pair = ["asset_id", "asset_type"]
    quotes_ = messages.bar_ticks(bars).where("event_time IS NOT NULL").withWatermark("event_time", WATERMARK) \
        .groupBy(*pair, F.window("event_time", WINDOW).alias("minute")).agg(F.max("price_crypto").alias("price_crypto"))
    timed = messages.trade_rows(trades).where("transaction_timestamp IS NOT NULL").join(assets.select("asset_id"), "asset_id", "left_semi")
    sides = timed.withWatermark("transaction_timestamp", WATERMARK) \
        .groupBy(*pair, "trade_type", F.window("transaction_timestamp", WINDOW).alias("minute")) \
        .agg(F.count("*").alias("n_trades"), F.sum(F.col("quantity").cast("long")).alias("total_quantity"))
    return sides.join(quotes_, [*pair, "minute"]).select(
        *pair, "trade_type", F.col("minute.start").alias("start_window"), "n_trades", "total_quantity",
        (F.col("price_crypto") * F.col("total_quantity")).alias("total_value"))


def run_until_idle(*queries: StreamingQuery) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish; re-raise their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


REPORT_DDL = "batch_id bigint, input_rows bigint, rows_dropped_by_watermark bigint, state_rows bigint, watermark string"


def _report(spark: SparkSession, batches: list) -> DataFrame:
    rows = []
    for p in batches:
        rows.append((int(p.batchId), int(p.numInputRows), sum(int(s.numRowsDroppedByWatermark) for s in p.stateOperators),
                     sum(int(s.numRowsTotal) for s in p.stateOperators), p.eventTime.get("watermark") if p.eventTime else None))
    return spark.createDataFrame(rows, REPORT_DDL).withColumn("watermark", F.col("watermark").try_cast("timestamp"))


def progress_report(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """One row per micro-batch that Spark still remembers of a query: rows read, ticks dropped as late, state rows
    and the watermark the batch used. :func:`run_recorded` keeps the report of every batch."""
    return _report(spark, query.recentProgress)


def run_recorded(spark: SparkSession, query: StreamingQuery, table: str, every_seconds: float = 1.0) -> None:
    """Wait for a query to end and meanwhile append the report of each of its micro-batches to ``table`` (created
    if missing), so late drops show while the stream runs. Re-raises the query's error.

    Spark remembers the last 100 batches; should more pass between two looks, the query is stopped with an error
    that names the setting to raise, and no gap goes unnoticed.
    """
    last = None
    ended = False
    while not ended:
        try:
            ended = query.awaitTermination(every_seconds)
        finally:
            # Triggers that found no data run no batch and repeat the next batch's number.
            new = [p for p in query.recentProgress if "addBatch" in p.durationMs and (last is None or p.batchId > last)]
            if new:
                _report(spark, new).withColumn("query_id", F.lit(str(query.id))).coalesce(1).write.mode("append").saveAsTable(table)
        ids = [p.batchId for p in new]
        expected = ids[:1] if last is None else [last + 1]
        if ids and ids != list(range(expected[0], expected[0] + len(ids))):
            query.stop()
            raise RuntimeError(f"batches after {last} left no report: raise spark.sql.streaming.numRecentProgressUpdates")
        last = ids[-1] if ids else last
