"""Reference SQL (DuckDB dialect) for the pricing jobs: the interval join is written as a plain
range join, independently of the binned form the Spark jobs use."""

from marketlake.plans.assets_sql import LATEST_ASSETS_CTE
from marketlake.plans.market_sql import QUOTES_CTE, TRADES_CTE

PRICING_CTE = QUOTES_CTE + "," + TRADES_CTE + "," + LATEST_ASSETS_CTE + """,
matches_closed AS (
  SELECT t.msg_id, t.transaction_id, t.document_id, t.asset_id, t.asset_type, t.transaction_timestamp,
         t.trade_type, t.quantity, q.start_window, q.price_crypto
  FROM trades t JOIN quotes q
    ON t.asset_id = q.asset_id AND t.asset_type = q.asset_type
   AND t.transaction_timestamp >= q.start_window AND t.transaction_timestamp <= q.end_window
),
matches_half_open AS (
  SELECT t.msg_id, t.transaction_id, t.document_id, t.asset_id, t.asset_type, t.transaction_timestamp,
         t.trade_type, t.quantity, q.start_window, q.price_crypto
  FROM trades t JOIN quotes q
    ON t.asset_id = q.asset_id AND t.asset_type = q.asset_type
   AND t.transaction_timestamp >= q.start_window AND t.transaction_timestamp < q.end_window
)"""

PRICED_COLUMNS = """m.document_id, m.asset_id, m.asset_type, a.url, m.price_crypto, m.quantity,
       m.price_crypto * m.quantity AS total_price_transaction, m.trade_type, m.transaction_timestamp"""

TRADE_QUOTE_MATCHES_CLOSED_SQL = "WITH " + PRICING_CTE + "\nSELECT * FROM matches_closed"

TRADE_QUOTE_MATCHES_HALF_OPEN_SQL = "WITH " + PRICING_CTE + "\nSELECT * FROM matches_half_open"

PRICED_TRADE_VIEW_SQL = "WITH " + PRICING_CTE + f"""
SELECT {PRICED_COLUMNS} FROM matches_closed m JOIN latest_assets a USING (asset_id)"""

PRICED_TRADES_LATEST_DAY_SQL = "WITH " + PRICING_CTE + f"""
SELECT {PRICED_COLUMNS} FROM matches_closed m JOIN latest_day_assets a USING (asset_id)"""

PRICED_TRADES_HALF_OPEN_SQL = "WITH " + PRICING_CTE + f"""
SELECT {PRICED_COLUMNS} FROM matches_half_open m JOIN latest_assets a USING (asset_id)"""

PRICED_TRADES_HALF_OPEN_LATEST_DAY_SQL = "WITH " + PRICING_CTE + f"""
SELECT {PRICED_COLUMNS} FROM matches_half_open m JOIN latest_day_assets a USING (asset_id)"""

PRICED_TRADES_FOR_DAY_SQL = "WITH " + PRICING_CTE + f"""
SELECT {PRICED_COLUMNS} FROM matches_closed m JOIN latest_assets a USING (asset_id)
WHERE CAST(m.transaction_timestamp AS DATE) = DATE '2024-05-12'"""

UNPRICED_TRADES_SQL = "WITH " + PRICING_CTE + """
SELECT msg_id, transaction_id, asset_id, asset_type, transaction_timestamp,
       CASE WHEN transaction_timestamp IS NULL THEN 'no_timestamp'
            WHEN msg_id NOT IN (SELECT msg_id FROM matches_closed) THEN 'no_quote'
            ELSE 'no_asset' END AS reason
FROM trades
WHERE transaction_timestamp IS NULL
   OR msg_id NOT IN (SELECT msg_id FROM matches_closed)
   OR asset_id NOT IN (SELECT asset_id FROM latest_assets)"""

PRICING_COVERAGE_SQL = "WITH " + PRICING_CTE + """,
priced AS (SELECT DISTINCT msg_id FROM matches_closed JOIN latest_assets USING (asset_id))
SELECT asset_id, asset_type, CAST(transaction_timestamp AS DATE) AS day, count(*) AS n_trades,
       count(p.msg_id) AS n_priced, count(p.msg_id) / count(*) AS coverage
FROM trades t LEFT JOIN priced p USING (msg_id)
WHERE transaction_timestamp IS NOT NULL
GROUP BY asset_id, asset_type, CAST(transaction_timestamp AS DATE)"""

DOUBLE_MATCHED_TRADES_SQL = "WITH " + PRICING_CTE + """
SELECT msg_id, any_value(transaction_timestamp) AS transaction_timestamp,
       min(start_window) AS earlier_window, max(start_window) AS later_window,
       arg_min_null(price_crypto, start_window) AS earlier_price, arg_max_null(price_crypto, start_window) AS later_price,
       arg_min_null(price_crypto, start_window) * any_value(quantity) AS excess_value
FROM matches_closed GROUP BY msg_id HAVING count(*) = 2"""

ASSETS_MISSING_LATEST_LOAD_SQL = "WITH " + PRICING_CTE + """
SELECT a.asset_id, max(a.load_date) AS last_load_date,
       coalesce((SELECT count(*) FROM matches_closed m WHERE m.asset_id = a.asset_id), 0) AS trades_dropped
FROM assets a
WHERE a.asset_id IS NOT NULL AND a.asset_id NOT IN (SELECT asset_id FROM latest_day_assets WHERE asset_id IS NOT NULL)
GROUP BY a.asset_id"""

# Priced from the stored quote table, which holds the windows that the stream has closed.
STORED_PRICED_TRADES_SQL = PRICED_TRADE_VIEW_SQL + """
WHERE m.start_window + INTERVAL 1 MINUTE <= (SELECT max(event_time) FROM ticks) - INTERVAL 2 MINUTE"""
