"""Reference SQL (DuckDB dialect) for the trade activity jobs."""

from marketlake.plans.pricing_sql import PRICED_COLUMNS, PRICING_CTE

HALF_OPEN_CTE = PRICING_CTE + f""",
priced_half_open AS (
  SELECT {PRICED_COLUMNS} FROM matches_half_open m JOIN latest_assets a USING (asset_id)
)"""

BUY_SELL_VOLUME_SQL = "WITH " + HALF_OPEN_CTE + """
SELECT asset_id, asset_type, trade_type, date_trunc('minute', transaction_timestamp) AS start_window,
       count(*) AS n_trades, sum(quantity) AS total_quantity, sum(total_price_transaction) AS total_value
FROM priced_half_open GROUP BY ALL"""

DAILY_TRADE_VOLUME_SQL = "WITH " + HALF_OPEN_CTE + """
SELECT asset_id, asset_type, trade_type, CAST(transaction_timestamp AS DATE) AS day,
       count(*) AS n_trades, sum(quantity) AS total_quantity, sum(total_price_transaction) AS total_value,
       count(DISTINCT document_id) AS n_traders
FROM priced_half_open GROUP BY ALL"""

TRADER_DAILY_VALUE_SQL = "WITH " + HALF_OPEN_CTE + """
SELECT document_id, asset_type, trade_type, CAST(transaction_timestamp AS DATE) AS day,
       count(*) AS n_trades, sum(total_price_transaction) AS total_value
FROM priced_half_open GROUP BY ALL"""
