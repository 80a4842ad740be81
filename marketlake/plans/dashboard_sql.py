"""Reference SQL (DuckDB dialect) for the dashboard panels."""

from marketlake.plans.market_sql import QUOTES_CTE

DOCS_HEAD = QUOTES_CTE + """,
docs AS (
  SELECT asset_id, asset_type, strftime(start_window, '%H:%M') AS start_window, price_crypto,
         strftime(start_window, '%Y-%m-%d') AS ref_date
  FROM quotes WHERE upper(asset_type) = 'USD'"""

DOCS_TAIL = """
),
asset_values AS (
  SELECT asset_id, max(price_crypto) AS v FROM docs WHERE asset_id IS NOT NULL GROUP BY asset_id
),
label_values AS (
  SELECT start_window, asset_id, max(price_crypto) AS v FROM docs WHERE asset_id IS NOT NULL GROUP BY ALL
),
label_ranks AS (
  SELECT *, row_number() OVER (PARTITION BY start_window ORDER BY v ASC NULLS LAST, asset_id) AS rk FROM label_values
),
top_labels AS (SELECT DISTINCT start_window FROM docs ORDER BY start_window LIMIT 50),
series AS (
  SELECT start_window, asset_id AS series, false AS is_other, CAST(rk AS INTEGER) AS rank, v AS price
  FROM label_ranks WHERE rk <= 3 AND start_window IN (SELECT start_window FROM top_labels)
  UNION ALL
  SELECT start_window, 'Other', true, 4, max(v)
  FROM label_ranks WHERE rk > 3 AND start_window IN (SELECT start_window FROM top_labels)
  GROUP BY start_window
),
tile_ranks AS (
  SELECT *, row_number() OVER (ORDER BY v DESC NULLS LAST, asset_id) AS rk FROM asset_values
)"""

DOCS_CTE = DOCS_HEAD + DOCS_TAIL
PERIOD_DOCS_CTE = DOCS_HEAD + """
    AND start_window >= TIMESTAMP '2024-05-10 00:00:00' AND start_window < TIMESTAMP '2024-05-11 00:00:00'""" + DOCS_TAIL
DAY_DOCS_CTE = DOCS_HEAD + "\n    AND strftime(start_window, '%Y-%m-%d') = '2024-05-12'" + DOCS_TAIL

PRICE_SERIES_PANEL_SQL = "WITH " + DOCS_CTE + "\nSELECT * FROM series"

TILE_SELECT = """
SELECT asset_id AS series, false AS is_other, CAST(rk AS INTEGER) AS rank, v AS price FROM tile_ranks WHERE rk <= 2
UNION ALL
SELECT 'Other', true, 3, max(v) FROM tile_ranks WHERE rk > 2 HAVING count(*) > 0"""

PEAK_PRICE_TILE_SQL = "WITH " + DOCS_CTE + TILE_SELECT

PEAK_PRICE_TILE_FOR_DAY_SQL = "WITH " + DAY_DOCS_CTE + TILE_SELECT

PRICE_SERIES_FOR_PERIOD_SQL = "WITH " + PERIOD_DOCS_CTE + "\nSELECT * FROM series"

TOP_PEAK_ASSETS_SQL = "WITH " + DOCS_CTE + """
SELECT asset_id, CAST(rk AS INTEGER) AS rank, v AS price FROM tile_ranks WHERE rk <= 2"""

LOWEST_ASSETS_PER_MINUTE_SQL = "WITH " + DOCS_CTE + """
SELECT start_window, asset_id, CAST(rk AS INTEGER) AS rank, v AS price FROM label_ranks WHERE rk <= 3"""

EARLIEST_MINUTE_LABELS_SQL = "WITH " + DOCS_CTE + """
SELECT start_window, CAST(row_number() OVER (ORDER BY start_window) AS INTEGER) AS label_rank,
       count(*) AS n_docs, count(DISTINCT ref_date) AS n_days
FROM docs WHERE start_window IN (SELECT start_window FROM top_labels) GROUP BY start_window"""

SERIES_STATS_SQL = "WITH " + DOCS_CTE + """
SELECT series, is_other, count(*) AS n_points, max(price) AS max_price, min(price) AS min_price,
       avg(price) AS avg_price, max(start_window) AS last_label, arg_max_null(price, start_window) AS last_price
FROM series GROUP BY series, is_other"""
