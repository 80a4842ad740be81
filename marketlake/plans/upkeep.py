"""Lake upkeep jobs: compaction planning and rewriting, and replaying stored tables onto topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import session
from marketlake.functions import encoding
from marketlake.operators import compaction
from marketlake.plans import inputs
from marketlake.plans.streams import trade_table_stream
from marketlake.sources.feeds import read_table
from marketlake.sources.publish import publish


def compaction_candidates(spark: SparkSession, folder: str, target_bytes: int = compaction.DEFAULT_TARGET_BYTES) -> DataFrame:
    """Table partitions of the file listing made of many small files, and how few could remain."""
    inputs.prepare(spark)
    return compaction.compaction_candidates(read_table(spark, folder, "lake_files"), target_bytes)


def compact_trade_table(spark: SparkSession, source: str, target_bytes: int = compaction.DEFAULT_TARGET_BYTES) -> DataFrame:
    """Compact a date-partitioned trade table at ``source`` into a fresh folder and return its rows."""
    inputs.prepare(spark)
    destination = session.run_folder(spark, "compacted_trades")
    compaction.compact_path(spark, source, destination, "ref_date", target_bytes)
    return spark.read.parquet(destination)


def weekly_compaction_report(spark: SparkSession, folder: str) -> DataFrame:
    """One status per catalog object with the files and bytes the lake listing shows for it."""
    inputs.prepare(spark)
    objects = read_table(spark, folder, "catalog_objects", ["object_name", "object_type"])
    return compaction.compaction_report(objects, read_table(spark, folder, "lake_files"))


def trade_messages(trades: DataFrame) -> DataFrame:
    """Trade-table rows in the producer's wire format, one ``value`` per row."""
    return trades.select(
        encoding.trade_message(
            F.col("transaction_id"), F.col("quantity"), F.col("document_id"), F.col("asset_id"),
            F.col("asset_type"), F.col("trade_type"), F.col("transaction_timestamp"), F.col("ref_date"),
        ).alias("value")
    )


def trade_topic_replay(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Build the trade table with the streaming ingest, publish every row as one unkeyed message and
    return the published messages."""
    inputs.prepare(spark)
    destination = destination or session.run_folder(spark, "trade_replay")
    publish(trade_messages(trade_table_stream(spark, folder)), destination)
    return spark.read.text(destination)


def bar_messages(quotes: DataFrame) -> DataFrame:
    """Quotes with a currency and a price as one-pair bar messages, keyed by the quote."""
    replayable = quotes.where(F.col("asset_type").isNotNull() & F.col("price_crypto").isNotNull())
    return replayable.select(
        "asset_id", "asset_type", "start_window",
        encoding.bar_message(F.col("asset_id"), F.col("asset_type"), F.col("price_crypto"), F.col("start_window")).alias("value"),
    )


def bar_topic_replay(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Publish the minute quotes as bar messages, so the quote job can be rerun from stored quotes;
    returns each quote's key with its message."""
    inputs.prepare(spark)
    destination = destination or session.run_folder(spark, "bar_replay")
    outbox = destination + "/outbox"
    bar_messages(inputs.minute_quotes(spark, folder)).write.parquet(outbox)
    published = spark.read.parquet(outbox)
    publish(published, destination + "/messages")
    return published
