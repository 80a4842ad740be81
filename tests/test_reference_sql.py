"""Each job compared with its reference SQL, run in DuckDB over the same landed tables (sf0.01)."""

import pytest

from compare import assert_same_rows, duckdb_rows, spark_rows
from marketlake.plans import (assets, assets_sql, dashboard, dashboard_sql, governance, governance_scan_sql, governance_sql, investing,
                              investing_sql, lake, lake_sql, market, market_sql, pricing, pricing_sql, upkeep, volume, volume_sql)

PAIRS = [
    (market, market_sql), (pricing, pricing_sql), (assets, assets_sql), (dashboard, dashboard_sql),
    (volume, volume_sql), (governance, governance_sql), (governance, governance_scan_sql), (upkeep, governance_sql),
    (lake, lake_sql), (investing, investing_sql),
]
CASES = sorted(
    {(name[:-4].lower(), sqlmod.__name__, name) for job_mod, sqlmod in PAIRS for name in dir(sqlmod)
     if name.endswith("_SQL") and hasattr(job_mod, name[:-4].lower())}
)
JOBS = {m.__name__: m for m, _ in PAIRS}
SQLS = {s.__name__: s for _, s in PAIRS}


def _job(name):
    for m in JOBS.values():
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("job, sql_module, constant", CASES)
def test_job_matches_reference_sql(spark, landed, job, sql_module, constant):
    df = _job(job)(spark, landed)
    cols, expected = duckdb_rows(landed, getattr(SQLS[sql_module], constant))
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, cols)


def test_distinct_traders_within_error(spark, sf001):
    approx = {(r.asset_id, r.asset_type, r.day): (r.n_trades, r.n_traders_approx)
              for r in volume.distinct_traders_per_asset_day(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, "WITH " + market_sql.TRADES_CTE + """
        SELECT asset_id, asset_type, CAST(transaction_timestamp AS DATE), count(*), count(DISTINCT document_id)
        FROM trades WHERE transaction_timestamp IS NOT NULL GROUP BY ALL""")
    assert len(exact) == len(approx)
    for a, t, d, n, k in exact:
        got_n, got_k = approx[(a, t, d)]
        assert got_n == n
        assert abs(got_k - k) <= max(1, 0.05 * k)


@pytest.mark.parametrize("job", ["quote_table_stream", "trade_table_stream", "serving_index_stream", "bar_stream_fanout",
                                 "live_price_board"])
def test_stream_final_tables_match_reference_sql(spark, sf001, job):
    from marketlake.plans import streams, streams_sql
    df = getattr(streams, job)(spark, sf001)
    cols, expected = duckdb_rows(sf001, getattr(streams_sql, job.upper() + "_SQL"))
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, cols)


def test_arrival_delay_counts_and_percentiles(spark, landed):
    df = market.bar_arrival_delay(spark, landed)
    got = [(r.asset_id, r.asset_type, r.day, r.n_ticks, r.delay_max_seconds, r.n_after_close) for r in df.collect()]
    cols, expected = duckdb_rows(landed, market_sql.BAR_ARRIVAL_DELAY_COUNTS_SQL)
    assert_same_rows(got, expected, cols)
    for r in df.collect():
        assert r.delay_p50_seconds <= r.delay_p95_seconds <= r.delay_max_seconds


def test_stream_and_batch_quotes_agree(spark, sf001):
    from marketlake.plans import streams
    assert streams.stream_batch_agreement(spark, sf001).count() == 0


def test_trade_replay_matches_reference_sql(spark, landed):
    from marketlake.plans import streams_sql
    df = upkeep.trade_topic_replay(spark, landed)
    cols, expected = duckdb_rows(landed, streams_sql.TRADE_TOPIC_REPLAY_SQL)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, cols)
