"""Reference SQL (DuckDB dialect) for the investors' jobs."""

from marketlake.plans.lake_sql import SILVER_CTE
from marketlake.plans.market_sql import QUOTES_CTE

ASSET_COMOVEMENT_SQL = "WITH " + QUOTES_CTE + """,
returns AS (
  SELECT n.asset_id, n.start_window, ln(n.price_crypto / p.price_crypto) AS r
  FROM quotes n JOIN quotes p ON p.asset_id = n.asset_id AND p.end_window = n.start_window
  WHERE n.asset_type = 'USD' AND p.asset_type = 'USD' AND n.price_crypto > 0 AND p.price_crypto > 0
)
SELECT a.asset_id AS asset_a, b.asset_id AS asset_b, count(*) AS n_minutes,
       CASE WHEN max(a.r) - min(a.r) > 1e-12 AND max(b.r) - min(b.r) > 1e-12
            THEN covar_pop(a.r, b.r) / (stddev_pop(a.r) * stddev_pop(b.r)) END AS correlation
FROM returns a JOIN returns b ON a.start_window = b.start_window AND a.asset_id < b.asset_id
GROUP BY ALL HAVING count(*) >= 3"""

PRICE_MOVE_TRADING_SQL = "WITH " + SILVER_CTE + ", " + QUOTES_CTE + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id, asset_type ORDER BY start_window) AS i
  FROM quotes WHERE asset_type IS NOT NULL AND price_crypto IS NOT NULL
),
steps AS (
  SELECT b.asset_id, b.asset_type, b.i, sign(b.price_crypto - a.price_crypto) AS way, a.start_window AS from_window,
         b.end_window, a.price_crypto AS p, b.price_crypto AS q
  FROM numbered a JOIN numbered b ON a.asset_id = b.asset_id AND a.asset_type = b.asset_type AND b.i = a.i + 1
),
islands AS (SELECT *, i - row_number() OVER (PARTITION BY asset_id, asset_type, way ORDER BY i) AS island FROM steps),
moves AS (
  SELECT asset_id, asset_type, CASE WHEN way > 0 THEN 'rise' ELSE 'fall' END AS direction, min(from_window) AS move_start,
         max(end_window) AS move_end, arg_min(p, i) AS first_price, arg_max(q, i) AS last_price
  FROM islands WHERE way != 0 GROUP BY asset_id, asset_type, way, island
)
SELECT m.*, count(s.transaction_id) AS n_trades, count(DISTINCT s.document_id) AS n_traders,
       coalesce(sum(s.quantity) FILTER (s.trade_type = 'BUY'), 0) AS buy_quantity,
       coalesce(sum(s.quantity) FILTER (s.trade_type = 'SELL'), 0) AS sell_quantity
FROM moves m LEFT JOIN silver s ON s.asset_id = m.asset_id AND s.asset_type = m.asset_type
  AND s.transaction_timestamp >= m.move_start AND s.transaction_timestamp < m.move_end
WHERE m.first_price > 0 AND abs(m.last_price - m.first_price) >= 0.01 * m.first_price
GROUP BY ALL"""

DAILY_USD_TURNOVER_SQL = "WITH " + SILVER_CTE + ", " + QUOTES_CTE + """,
days AS (SELECT DISTINCT asset_type, CAST(transaction_timestamp AS DATE) AS day FROM silver),
rates AS (
  SELECT d.asset_type, d.day, CASE WHEN d.asset_type = 'USD' THEN 1 ELSE coalesce(
    (SELECT avg(q.price_crypto) FROM quotes q
     WHERE q.asset_id = d.asset_type AND q.asset_type = 'USD' AND q.ref_date = d.day AND q.price_crypto > 0),
    (SELECT avg(u.price_crypto / o.price_crypto) FROM quotes u JOIN quotes o USING (asset_id, start_window)
     WHERE u.asset_type = 'USD' AND o.asset_type = d.asset_type AND o.ref_date = d.day AND u.price_crypto > 0 AND o.price_crypto > 0)) END AS rate
  FROM days d
)
SELECT s.asset_id, CAST(s.transaction_timestamp AS DATE) AS day, count(*) AS n_trades, count(*) - count(r.rate) AS n_unconverted,
       coalesce(sum(q.price_crypto * s.quantity * r.rate), 0) AS turnover_usd
FROM silver s
JOIN quotes q ON q.asset_id = s.asset_id AND q.asset_type = s.asset_type AND q.price_crypto IS NOT NULL
  AND s.transaction_timestamp >= q.start_window AND s.transaction_timestamp < q.end_window
LEFT JOIN rates r ON r.asset_type = s.asset_type AND r.day = CAST(s.transaction_timestamp AS DATE)
GROUP BY ALL"""

EXACT_ACTIVE_TRADERS_SQL = "WITH " + SILVER_CTE + """,
timed AS (SELECT *, CAST(transaction_timestamp AS DATE) AS day FROM trades WHERE transaction_timestamp IS NOT NULL),
days AS (SELECT DISTINCT asset_id, asset_type, day FROM timed)
SELECT d.asset_id, d.asset_type, d.day, count(*) FILTER (t.day > d.day - 7) AS n_trades_7d,
       count(DISTINCT t.document_id) FILTER (t.day > d.day - 7) AS traders_7d, count(DISTINCT t.document_id) AS traders_to_date
FROM days d JOIN timed t ON t.asset_id IS NOT DISTINCT FROM d.asset_id AND t.asset_type IS NOT DISTINCT FROM d.asset_type AND t.day <= d.day
GROUP BY ALL"""
