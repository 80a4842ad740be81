"""Reading landed tables and topic messages.

A folder of landed tables holds one Parquet dataset per table, named ``<table>.parquet``. Message
feeds keep only the columns the decoders use, so the Parquet scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_COLUMNS = ["msg_id", "received_at", "value"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """One landed table; with ``columns``, only those are read from the files."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed message feed: ``msg_id, received_at, value``.

    Decoding JSON is the CPU-heavy step of every job. A small feed landed as one file with one row
    group is read by a single task, so when the scan yields fewer splits than the cluster's
    parallelism the raw messages are first spread round-robin over that many tasks. Large feeds split
    into many scan tasks by themselves and are decoded where they are read, without this shuffle.
    """
    return spread_if_narrow(read_table(spark, folder, name, FEED_COLUMNS))


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """``df`` spread round-robin over the cluster's parallelism when its scan has fewer splits than
    that, so CPU-heavy per-row work (JSON decoding, regex scans) is not left to one task; returned
    unchanged otherwise."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def stream_feed(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                columns: list[str] = FEED_COLUMNS) -> DataFrame:
    """A landed feed read as a stream of its files. ``folder`` may hold the feed as one
    ``<name>.parquet`` file or as a directory of that name; new files landing there are picked up."""
    schema = read_table(spark, folder, name, columns).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, the path may be a single file; a plain path must be a directory.
    return reader.parquet(f"{folder.rstrip('/')}/{name}[.]parquet")


def read_topic(spark: SparkSession, topic: str, options: dict[str, str] | None = None, fmt: str = "kafka") -> DataFrame:
    """Subscribe to a message topic as a stream, passing connection and authentication options
    through. Requires the topic connector on the classpath; untested without one."""
    reader = spark.readStream.format(fmt).option("subscribe", topic)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        F.col("offset").alias("msg_id"), F.col("timestamp").alias("received_at"), F.col("value").cast("string").alias("value")
    )
