"""Reference SQL (DuckDB dialect) for the asset dimension jobs."""

ASSETS_CTE = """
asset_pages AS (
  SELECT requested_at, body FROM icon_loads
  WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
asset_elements AS (
  SELECT requested_at, unnest(json_extract(body, '$[*]')) AS e FROM asset_pages
),
assets AS (
  SELECT json_extract_string(e, '$.asset_id') AS asset_id, json_extract_string(e, '$.url') AS url,
         date_trunc('second', timezone('UTC', requested_at)) AS load_date
  FROM asset_elements WHERE json_type(e) = 'OBJECT'
)"""

LATEST_ASSETS_CTE = ASSETS_CTE + """,
ranked_assets AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY load_date DESC, url DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY asset_id) AS n_loads
  FROM assets WHERE asset_id IS NOT NULL
),
latest_assets AS (SELECT asset_id, url, load_date, n_loads FROM ranked_assets WHERE rn = 1),
latest_day_assets AS (
  SELECT asset_id, url, load_date FROM assets
  WHERE CAST(load_date AS DATE) >= (SELECT max(CAST(load_date AS DATE)) FROM assets)
)"""

ASSET_ICON_LOAD_SQL = "WITH " + ASSETS_CTE + "\nSELECT * FROM assets"

LATEST_ASSET_ICONS_SQL = "WITH " + LATEST_ASSETS_CTE + "\nSELECT * FROM latest_assets"

LATEST_ASSET_LOAD_DATE_SQL = "WITH " + ASSETS_CTE + """,
d AS (SELECT max(CAST(load_date AS DATE)) AS latest_day FROM assets)
SELECT d.latest_day,
       (SELECT count(*) FROM assets WHERE CAST(load_date AS DATE) = d.latest_day) AS n_rows_that_day,
       (SELECT count(DISTINCT asset_id) FROM assets WHERE CAST(load_date AS DATE) = d.latest_day) AS n_assets_that_day
FROM d"""

LATEST_DAY_ASSETS_SQL = "WITH " + LATEST_ASSETS_CTE + "\nSELECT * FROM latest_day_assets"

ICON_URL_CHANGES_SQL = "WITH " + ASSETS_CTE + """,
ordered AS (
  SELECT asset_id, load_date, url,
         lag(url) OVER w AS previous_url, row_number() OVER w AS rn
  FROM assets WHERE asset_id IS NOT NULL
  WINDOW w AS (PARTITION BY asset_id ORDER BY load_date, url ASC NULLS FIRST)
)
SELECT asset_id, load_date, previous_url, url FROM ordered
WHERE rn > 1 AND url IS DISTINCT FROM previous_url"""

FAILED_ICON_LOADS_SQL = """
SELECT load_id, timezone('UTC', requested_at) AS requested_at, status_code,
       CASE WHEN status_code <> 200 THEN 'http_error'
            WHEN NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 'bad_body'
            ELSE 'empty' END AS reason
FROM icon_loads
WHERE status_code <> 200 OR NOT json_valid(body) OR json_type(body) <> 'ARRAY'
   OR len(list_filter(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')) = 0"""
