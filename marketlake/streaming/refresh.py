"""Restartable ingest of bars, trades and icon pages into the lake's tables, with a ledger of every delivery.

A call takes what arrived since the last one, in two steps. First a stream per feed copies the new messages as they
are into the lake; its checkpoint keeps the feed's progress, whether that is a landing folder or a topic. Then the
copied delivery is turned into rows of the feed's table. The ledger's rows come last and end the call: if it stopped
before, the next one takes up its deliveries, with what arrived since, and replaces what the stopped one left.

Quotes are windows that close two minutes after the newest tick's time. The ledger keeps that limit, and where the
windows still open wait for the next delivery. Ticks for closed windows are late: they are counted, and set aside in
a table of their own, from which :func:`repair_late_quotes` corrects the stored quotes.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from marketlake.functions.timebins import bin_start, duration_seconds, shift, utc_date
from marketlake.operators import assets, messages
from marketlake.sources import live_tables, tables
from marketlake.streaming.jobs import WATERMARK, WINDOW, run_until_idle

Lake = tuple[str, str]  # a database and its location
WINDOW_KEYS = ["asset_id", "asset_type", "start_window"]
LEDGER, LATE = "delivery_ledger", "late_quote_windows"
LEDGER_DDL = ("delivery BIGINT, received_to TIMESTAMP, n_messages BIGINT, n_appended BIGINT, n_late BIGINT, newest_tick TIMESTAMP, "
              "open_windows STRING, table_name STRING")
LEDGER_ENTRY_DDL = LEDGER_DDL.replace("TIMESTAMP", "BIGINT")  # with times in microseconds
LEDGER_ENTRY = [column.split()[0] for column in LEDGER_DDL.split(", ")]
LATE_DDL = "asset_id STRING, asset_type STRING, start_window TIMESTAMP, price_crypto DOUBLE, n_ticks BIGINT"
TABLES = {"quotes": tables.QUOTE_TABLE, "trades": tables.TRADE_TABLE, "assets": tables.ASSET_TABLE}
# How compacted files are sorted: by these columns, then by time, so a pair's or asset's rows of a period stand together.
SORTED_BY = {
    "quotes": (["asset_id", "asset_type"], "start_window"),
    "trades": (["asset_id", "asset_type"], "transaction_timestamp"),
    "assets": (["asset_id"], "load_date"),
}


def create_lake(spark: SparkSession, lake: Lake) -> None:
    """The database with its tables, as far as they are missing. Quotes and trades are partitioned by ``ref_date``."""
    database, location = lake
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    tables.create_table(spark, f"{database}.{LEDGER}", LEDGER_DDL, f"{location}/{LEDGER}")
    for name, (ddl, partition) in (tables.TABLES | {LATE: (LATE_DDL, None)}).items():
        live_tables.create(spark, f"{database}.{name}", ddl, f"{location}/{name}", partition)


def last_deliveries(spark: SparkSession, lake: Lake) -> dict[str, Row]:
    """The last finished delivery of each feed: its number, the newest tick so far and where open windows wait."""
    row = F.struct("delivery", "open_windows", F.unix_micros("newest_tick").alias("newest"))
    return dict(spark.table(f"{lake[0]}.{LEDGER}").groupBy("table_name").agg(F.max_by(row, "delivery")).collect())


def refresh(spark: SparkSession, lake: Lake, feeds: dict[str, DataFrame]) -> None:
    """Brings the lake's tables up to date with their feeds: streams of bar messages for ``quotes``, of trade messages
    for ``trades`` and of icon pages for ``assets``. Without new messages nothing is appended."""
    create_lake(spark, lake)
    last = last_deliveries(spark, lake)
    numbers = {feed: last[feed].delivery + 1 if feed in last else 1 for feed in feeds}
    run_until_idle(*(
        stream.withColumn("delivery", F.lit(numbers[feed])).writeStream.partitionBy("delivery")
        .option("checkpointLocation", f"{lake[1]}/_checkpoints/arrivals-{feed}").trigger(availableNow=True)
        .format("parquet").start(f"{lake[1]}/arrivals/{feed}") for feed, stream in feeds.items()))

    def post(feed: str) -> dict | None:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{lake[1]}/arrivals/{feed}")
        if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            return None  # the feed never had a message
        schema = StructType([*feeds[feed].schema, StructField("delivery", IntegerType())])
        arrived = spark.read.schema(schema).parquet(path.toString()).where(F.col("delivery") == numbers[feed]).drop("delivery")
        return _post(spark, lake, feed, arrived, numbers[feed], last.get(feed))

    with ThreadPoolExecutor(len(feeds)) as pool:  # the feeds' tables don't depend on each other
        posted = [entry for entry in pool.map(post, feeds) if entry]
    if posted:
        ledger = spark.table(f"{lake[0]}.{LEDGER}")
        entries = spark.createDataFrame([tuple(map(entry.get, LEDGER_ENTRY)) for entry in posted], LEDGER_ENTRY_DDL)
        entries.withColumns({c: F.timestamp_micros(c) for c in ("received_to", "newest_tick")}).select(ledger.columns) \
            .coalesce(1).write.insertInto(f"{lake[0]}.{LEDGER}")


def _post(spark: SparkSession, lake: Lake, feed: str, arrived: DataFrame, delivery: int, last: Row | None) -> dict | None:
    """Turns a copied delivery into rows of the feed's table; returns its entry in the ledger, or None if it is empty."""
    received = F.unix_micros(F.max("requested_at" if feed == "assets" else "received_at"))
    n_messages, received_to = arrived.agg(F.count("*"), received).first()
    if not n_messages:
        return None
    table = f"{lake[0]}.{TABLES[feed]}"
    if feed == "quotes":
        done = _post_quotes(spark, lake, table, arrived, delivery, last)
    else:
        rows = messages.trade_rows(arrived) if feed == "trades" else assets.load_assets(arrived)
        done = {"n_appended": live_tables.append(spark, table, rows, delivery), "n_late": 0}
    return {"delivery": delivery, "received_to": received_to, "n_messages": n_messages, "table_name": feed} | done


def _post_quotes(spark: SparkSession, lake: Lake, table: str, arrived: DataFrame, delivery: int, last) -> dict:
    width = duration_seconds(WINDOW)
    folder = f"{lake[1]}/windows/{uuid.uuid4().hex}"
    ticks = messages.bar_ticks(arrived).where("event_time IS NOT NULL")
    ticks.groupBy("asset_id", "asset_type", bin_start("event_time", width).alias("start_window")).agg(
        F.max("price_crypto").alias("price_crypto"), F.count("*").alias("n_ticks"), F.max("event_time").alias("newest")
    ).write.parquet(f"{folder}/new")
    windows = spark.read.parquet(f"{folder}/new")
    closes_by = lambda newest: F.unix_micros(shift("start_window", width)) <= newest - duration_seconds(WATERMARK) * 1_000_000
    before = F.lit(last.newest if last else None).cast("long")
    late = F.coalesce(closes_by(before), F.lit(False))
    n_late, newest = windows.agg(F.coalesce(F.sum(F.when(late, F.col("n_ticks"))), F.lit(0)),
                                 F.greatest(F.max(F.unix_micros("newest")), before)).first()
    if n_late:
        live_tables.append(spark, f"{lake[0]}.{LATE}", windows.where(late), delivery)
    current = windows.where(~late).select(*WINDOW_KEYS, "price_crypto")
    if last and last.open_windows:
        current = current.union(spark.read.parquet(last.open_windows))
    current = current.groupBy(*WINDOW_KEYS).agg(F.max("price_crypto").alias("price_crypto"))
    closed = F.coalesce(closes_by(F.lit(newest).cast("long")), F.lit(False))
    current.where(~closed).write.parquet(f"{folder}/open")
    quotes = current.where(closed).withColumns({"end_window": shift("start_window", width), "ref_date": utc_date("start_window")})
    return {"n_appended": live_tables.append(spark, table, quotes, delivery), "n_late": n_late, "open_windows": f"{folder}/open",
            "newest_tick": newest}


def delivery_report(spark: SparkSession, lake: Lake) -> DataFrame:
    """What each delivery brought: ``day`` of its last message, ``table_name``, ``n_messages``, ``n_appended``, ``n_late``."""
    return spark.table(f"{lake[0]}.{LEDGER}").select(utc_date("received_to").alias("day"), "table_name", "n_messages", "n_appended", "n_late")


def repair_late_quotes(spark: SparkSession, lake: Lake) -> DataFrame:
    """Corrects the stored quotes by the ticks that came too late for them, and returns the corrections.

    A window's price can only rise or take the place of a NULL; windows that had late ticks alone are added. Only the
    dates with corrections are written anew, and shown in one step. A repeated repair finds nothing to correct.
    """
    table = f"{lake[0]}.{tables.QUOTE_TABLE}"
    last = last_deliveries(spark, lake).get("quotes")
    late = spark.table(f"{lake[0]}.{LATE}").groupBy(*WINDOW_KEYS).agg(F.max("price_crypto").alias("late_price"))
    stored = spark.table(table).select(*WINDOW_KEYS, F.col("price_crypto").alias("stored_price"), F.lit(True).alias("is_stored"))
    both = _same_window(late, stored, "left")
    price = F.greatest("stored_price", "late_price")
    folder = f"{lake[1]}/corrections/{uuid.uuid4().hex}"
    both.select(*WINDOW_KEYS, "stored_price", price.alias("repaired_price"), F.col("is_stored").isNull().alias("was_missing")) \
        .where(F.col("was_missing") | ~F.col("stored_price").eqNullSafe(F.col("repaired_price"))).write.parquet(folder)
    corrections = spark.read.parquet(folder)
    days = [r[0] for r in corrections.select(utc_date("start_window")).distinct().collect()]
    if days:
        rows = _same_window(spark.table(table).where(F.col("ref_date").isin(days)).drop("end_window", "ref_date"),
                            corrections.select(*WINDOW_KEYS, "repaired_price", F.lit(True).alias("repaired")), "full")
        rows = rows.select(*WINDOW_KEYS, shift("start_window", WINDOW).alias("end_window"),
                           F.when(F.col("repaired"), F.col("repaired_price")).otherwise(F.col("price_crypto")).alias("price_crypto"),
                           utc_date("start_window").alias("ref_date"))
        live_tables.rewrite(spark, table, rows, days, last.delivery)
    return corrections


def _same_window(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Joins on the window's keys; a NULL asset or currency is a value like others."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in WINDOW_KEYS})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in WINDOW_KEYS]
    joined = left.join(renamed, same, how)
    keys = {k: F.when(F.col("_start_window").isNotNull(), F.col(f"_{k}")).otherwise(F.col(k)) for k in WINDOW_KEYS}
    return joined.select(*(c.alias(k) for k, c in keys.items()), *(c for c in joined.columns if c.lstrip("_") not in WINDOW_KEYS))


def compact_lake(spark: SparkSession, lake: Lake, target_bytes: int = 512 << 20) -> dict[str, tuple[int, int, int]]:
    """Compacts the tables between two refreshes; returns each one's rows and its files before and after."""
    done, last = {}, last_deliveries(spark, lake)
    for feed, (keys, time) in SORTED_BY.items():
        table = f"{lake[0]}.{TABLES[feed]}"
        order = [*map(F.col, keys), F.date_trunc("hour", time), F.col(time)]
        files = live_tables.compact(spark, table, last[feed].delivery if feed in last else 0, order, target_bytes)
        done[feed] = (spark.table(table).count(), *files)
    return done
