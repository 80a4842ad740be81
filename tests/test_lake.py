import datetime as dt
import tempfile
import uuid

from compare import assert_same_rows, duckdb_rows, spark_rows
from marketlake.plans import lake, pricing, pricing_sql


def test_lake_jobs_equal_feed_jobs(spark, sf001):
    root = tempfile.mkdtemp(prefix="lake-")
    db = f"lake_{uuid.uuid4().hex[:8]}"
    lake.backfill_lake(spark, sf001, db, root)
    from_lake = lake.priced_trades_from_lake(spark, db)
    from_feeds = pricing.priced_trade_view(spark, sf001)
    assert from_lake.columns == from_feeds.columns
    assert_same_rows(spark_rows(from_lake), spark_rows(from_feeds))

    day = dt.date(2024, 5, 12)
    for_day = lake.priced_trades_for_day_from_lake(spark, db, day)
    assert_same_rows(spark_rows(for_day), spark_rows(pricing.priced_trades_for_day(spark, sf001, day)))
    plan = for_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ref_date" in plan


def test_stored_view_follows_its_tables(spark, sf001):
    root = tempfile.mkdtemp(prefix="stored-")
    given = (f"stored_{uuid.uuid4().hex[:8]}", root)
    cols, expected = duckdb_rows(sf001, pricing_sql.STORED_PRICED_TRADES_SQL)
    view = lake.stored_priced_trades(spark, sf001, given)
    assert view.columns == cols
    assert_same_rows(spark_rows(view), expected, cols)
    again = lake.stored_priced_trades(spark, sf001, given)  # nothing new has landed
    assert again.count() == len(expected)
