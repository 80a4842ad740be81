"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs run until idle: with
every message available at once, the quote stream emits exactly the windows that close at least the
watermark delay before the newest tick."""

from marketlake.plans.assets_sql import LATEST_ASSETS_CTE
from marketlake.plans.market_sql import QUOTES_CTE, TRADES_CTE

CLOSED_QUOTES_CTE = QUOTES_CTE + """,
closed_quotes AS (
  SELECT * FROM quotes WHERE end_window <= (SELECT max(event_time) FROM ticks) - INTERVAL 2 MINUTE
)"""

QUOTE_TABLE_STREAM_SQL = "WITH " + CLOSED_QUOTES_CTE + "\nSELECT * FROM closed_quotes"

SERVING_INDEX_STREAM_SQL = "WITH " + CLOSED_QUOTES_CTE + """
SELECT asset_id, asset_type, strftime(start_window, '%H:%M') AS start_window, price_crypto,
       strftime(start_window, '%Y-%m-%d') AS ref_date
FROM closed_quotes"""

BAR_STREAM_FANOUT_SQL = SERVING_INDEX_STREAM_SQL

TRADE_TABLE_STREAM_SQL = "WITH " + TRADES_CTE + """
SELECT transaction_id, document_id, asset_id, asset_type, transaction_timestamp, trade_type, quantity, ref_date
FROM trades"""

# The replayed trade messages: the trade table's rows as flat JSON without spaces, NULL fields left
# out, in the producer's key order.
TRADE_TOPIC_REPLAY_SQL = "WITH " + TRADES_CTE + """
SELECT '{' || concat_ws(',',
    CASE WHEN transaction_id IS NOT NULL THEN '"transaction_id":' || CAST(transaction_id AS VARCHAR) END,
    CASE WHEN quantity IS NOT NULL THEN '"quantity":' || CAST(quantity AS VARCHAR) END,
    CASE WHEN document_id IS NOT NULL THEN '"document_id":' || to_json(document_id) END,
    CASE WHEN asset_id IS NOT NULL THEN '"asset_id":' || to_json(asset_id) END,
    CASE WHEN asset_type IS NOT NULL THEN '"asset_type":' || to_json(asset_type) END,
    CASE WHEN trade_type IS NOT NULL THEN '"trade_type":' || to_json(trade_type) END,
    CASE WHEN transaction_timestamp IS NOT NULL
         THEN '"transaction_timestamp":"' || strftime(transaction_timestamp, '%Y-%m-%d %H:%M:%S') || '"' END,
    CASE WHEN ref_date IS NOT NULL THEN '"ref_date":"' || strftime(ref_date, '%Y-%m-%d') || '"' END
  ) || '}' AS value
FROM trades"""

# With every message available at once the stream emits exactly the closed batch windows, so the
# reconciliation has no rows.
STREAM_BATCH_AGREEMENT_SQL = """
SELECT CAST(NULL AS VARCHAR) AS asset_id, CAST(NULL AS VARCHAR) AS asset_type, CAST(NULL AS TIMESTAMP) AS start_window,
       CAST(NULL AS TIMESTAMP) AS end_window, CAST(NULL AS DOUBLE) AS price_crypto, CAST(NULL AS DATE) AS ref_date,
       CAST(NULL AS VARCHAR) AS side
WHERE false"""

# The board after the last message: late ticks and the newest minutes count too.
LIVE_PRICE_BOARD_SQL = "WITH " + QUOTES_CTE + "," + LATEST_ASSETS_CTE + """,
priced AS (
  SELECT *, max(start_window) OVER (PARTITION BY asset_id, asset_type) AS newest FROM quotes WHERE price_crypto IS NOT NULL
),
board AS (
  SELECT asset_id, asset_type, newest AS start_window, arg_max(price_crypto, start_window) AS price_crypto,
         arg_max(price_crypto, start_window) FILTER (start_window <= newest - INTERVAL 24 HOUR) AS price_24h_ago,
         max(price_crypto) FILTER (start_window > newest - INTERVAL 24 HOUR) AS high_24h,
         min(price_crypto) FILTER (start_window > newest - INTERVAL 24 HOUR) AS low_24h
  FROM priced GROUP BY asset_id, asset_type, newest
)
SELECT b.asset_id, b.asset_type, a.url, b.start_window, b.price_crypto, b.price_24h_ago,
       CASE WHEN b.price_24h_ago <> 0 THEN 100 * (b.price_crypto / b.price_24h_ago - 1) END AS change_pct, b.high_24h, b.low_24h
FROM board b LEFT JOIN latest_assets a ON a.asset_id = b.asset_id"""
