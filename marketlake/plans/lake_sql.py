"""Reference SQL (DuckDB) for jobs that fill stored tables."""

from marketlake.plans.market_sql import QUOTES_CTE, TRADES_CTE

SILVER_CTE = TRADES_CTE + """,
judged AS (
  SELECT t.* REPLACE (translate(trim(t.trade_type, ' '), 'buysel', 'BUYSEL') AS trade_type), f.received_at AS arrived
  FROM trades t JOIN trade_feed f USING (msg_id)
),
silver AS (
  SELECT transaction_id, document_id, asset_id, asset_type, transaction_timestamp, trade_type, quantity,
         CAST(transaction_timestamp AS DATE) AS ref_date, count(*) OVER (PARTITION BY transaction_id) AS n_messages
  FROM judged
  WHERE transaction_id IS NOT NULL AND transaction_timestamp IS NOT NULL AND quantity IS NOT NULL AND trade_type IN ('BUY', 'SELL')
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived, msg_id) = 1
)"""

SILVER_TRADES_SQL = "WITH " + SILVER_CTE + """
SELECT transaction_id, document_id, asset_id, asset_type, transaction_timestamp, trade_type, quantity, ref_date, n_messages FROM silver"""

TRADER_PROFIT_SQL = "WITH " + SILVER_CTE + ", " + QUOTES_CTE + """,
latest AS (SELECT asset_id, asset_type, CAST(arg_max(price_crypto, start_window) AS DECIMAL(24, 10)) AS last_price FROM quotes WHERE price_crypto IS NOT NULL GROUP BY ALL),
priced AS (
  SELECT s.*, CAST(q.price_crypto AS DECIMAL(24, 10)) AS price, l.last_price, CASE s.trade_type WHEN 'BUY' THEN 1 ELSE -1 END AS sign
  FROM silver s
  LEFT JOIN quotes q ON q.asset_id = s.asset_id AND q.asset_type = s.asset_type
    AND s.transaction_timestamp >= q.start_window AND s.transaction_timestamp < q.end_window
  LEFT JOIN latest l ON l.asset_id = s.asset_id AND l.asset_type = s.asset_type
),
sums AS (
  SELECT document_id, asset_type, count(price) AS n_trades, count(*) - count(price) AS n_unpriced,
         coalesce(sum(price * quantity) FILTER (sign = 1), 0) AS buy_value, coalesce(sum(price * quantity) FILTER (sign = -1), 0) AS sell_value,
         coalesce(sum(sign * quantity * last_price) FILTER (price IS NOT NULL), 0) AS holdings_value
  FROM priced GROUP BY document_id, asset_type
)
SELECT document_id, asset_type, n_trades, n_unpriced, CAST(round(buy_value, 6) AS DOUBLE) AS buy_value,
       CAST(round(sell_value, 6) AS DOUBLE) AS sell_value, CAST(round(holdings_value, 6) AS DOUBLE) AS holdings_value,
       CAST(round(sell_value - buy_value + holdings_value, 6) AS DOUBLE) AS profit
FROM sums"""
