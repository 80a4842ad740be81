"""Reference SQL (DuckDB dialect) for the sensitive-data scans.

DuckDB's regular expressions have no lookarounds, so the bounded detectors are restated without
them: a card is a maximal run of digits of length 16, an IPv4 address a maximal run of digits and
dots that is exactly four dot-joined groups of one to three digits, and a phone number is followed by
a consumed non-digit or the end of the text. E-mail needs no lookaround.
"""

SCAN_TEXT_CTE = """
scanned AS (
  SELECT 'bar_feed' AS table_name, 'value' AS column_name, CAST(timezone('UTC', received_at) AS DATE) AS day, value AS text
  FROM bar_feed WHERE value IS NOT NULL
  UNION ALL
  SELECT 'trade_feed', 'value', CAST(timezone('UTC', received_at) AS DATE), value FROM trade_feed WHERE value IS NOT NULL
  UNION ALL
  SELECT 'icon_loads', 'body', CAST(timezone('UTC', requested_at) AS DATE), body FROM icon_loads WHERE body IS NOT NULL
),
counted AS (
  SELECT table_name, column_name, day,
         len(regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)*\\.[A-Za-z]{2,}')) AS email,
         len(list_filter(regexp_extract_all(text, '[0-9.]+'),
                         lambda x: regexp_full_match(x, '[0-9]{1,3}(\\.[0-9]{1,3}){3}'))) AS ipv4,
         len(list_filter(regexp_extract_all(text, '[0-9]+'), lambda x: length(x) = 16)) AS card,
         len(regexp_extract_all(text, '\\+[0-9]{1,3}(?:[ -][0-9]{3,4}){2,3}(?:[^0-9]|$)')) AS phone
  FROM scanned
),
long_counts AS (
  SELECT table_name, column_name, day, 'email' AS detector, email AS k FROM counted
  UNION ALL SELECT table_name, column_name, day, 'ipv4', ipv4 FROM counted
  UNION ALL SELECT table_name, column_name, day, 'card', card FROM counted
  UNION ALL SELECT table_name, column_name, day, 'phone', phone FROM counted
)"""

SENSITIVE_DATA_SCAN_SQL = "WITH " + SCAN_TEXT_CTE + """,
grid AS (
  SELECT * FROM (VALUES ('bar_feed', 'value'), ('trade_feed', 'value'), ('icon_loads', 'body')) t(table_name, column_name),
                (VALUES ('email'), ('ipv4'), ('card'), ('phone')) d(detector)
),
found AS (
  SELECT table_name, column_name, detector, count(*) FILTER (WHERE k > 0) AS n_rows, sum(k) AS n_matches
  FROM long_counts GROUP BY ALL
)
SELECT g.table_name, g.column_name, g.detector, coalesce(f.n_rows, 0) AS n_rows,
       CAST(coalesce(f.n_matches, 0) AS BIGINT) AS n_matches
FROM grid g LEFT JOIN found f USING (table_name, column_name, detector)"""

DAILY_SENSITIVE_FINDINGS_SQL = "WITH " + SCAN_TEXT_CTE + """
SELECT day, table_name, detector, count(*) AS n_rows, CAST(sum(k) AS BIGINT) AS n_matches
FROM long_counts WHERE k > 0 GROUP BY ALL"""
