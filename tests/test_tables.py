import tempfile
import uuid

from marketlake.plans import assets as asset_jobs
from marketlake.sources import tables


def test_create_tables_twice_is_harmless(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    db = f"t_{uuid.uuid4().hex[:8]}"
    first = tables.create_tables(spark, db, root)
    second = tables.create_tables(spark, db, root)
    assert first == second
    parts = {t: [c.name for c in spark.catalog.listColumns(name) if c.isPartition] for t, name in first.items()}
    assert parts == {"crypto_quote": ["ref_date"], "crypto_trader": ["ref_date"], "crypto_assets": []}


def test_asset_load_appends_one_run(spark, sf0001):
    root = tempfile.mkdtemp(prefix="assets-")
    db = f"a_{uuid.uuid4().hex[:8]}"
    once = asset_jobs.asset_icon_load(spark, sf0001, db, root).count()
    twice = asset_jobs.asset_icon_load(spark, sf0001, db, root).count()
    assert once > 0 and twice == 2 * once  # history is kept: a second run appends, never overwrites


def test_date_filter_prunes_trade_partitions(spark, sf0001):
    import datetime as dt

    from pyspark.sql import functions as F

    from marketlake.operators import messages
    from marketlake.sources.feeds import read_feed

    root = tempfile.mkdtemp(prefix="pruning-")
    db = f"p_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}'")
    table = tables.create_table(spark, f"{db}.crypto_trader", "transaction_id BIGINT, document_id STRING, asset_id STRING, "
                                "asset_type STRING, transaction_timestamp TIMESTAMP, trade_type STRING, quantity INT, "
                                "ref_date DATE", f"{root}/crypto_trader", "ref_date")
    tables.append(messages.trade_rows(read_feed(spark, sf0001, "trade_feed")), table)
    day = spark.table(table).where(F.col("ref_date") == F.lit(dt.date(2024, 5, 10)))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ref_date" in plan and "(ref_date" in plan.split("PartitionFilters:")[1]
    assert day.count() == spark.table(table).where("ref_date = DATE'2024-05-10'").count()


def test_narrow_scans_are_spread_and_wide_ones_left_alone(spark):
    from marketlake.sources.feeds import spread_if_narrow

    parallelism = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread_if_narrow(narrow).rdd.getNumPartitions() == parallelism
    wide = spark.range(100).repartition(parallelism * 2)
    assert spread_if_narrow(wide).rdd.getNumPartitions() == parallelism * 2
    assert sorted(r.id for r in spread_if_narrow(narrow).collect()) == list(range(100))
