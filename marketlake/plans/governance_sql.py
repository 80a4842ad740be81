"""Reference SQL (DuckDB dialect) for the alarm and storage jobs."""

STORAGE_SIZE_ALARM_SQL = """
SELECT resource, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n_samples, avg(value) AS avg_value,
       sum(value) > 1000000000 * count(*) AS alarm
FROM metric_samples WHERE metric = 'bucket_size_bytes' AND value IS NOT NULL GROUP BY ALL"""

STORAGE_ALARM_FORECAST_SQL = "WITH alarms AS (" + STORAGE_SIZE_ALARM_SQL + """),
lines AS (
  SELECT resource, count(*) AS n_days, max(day) AS last_day, arg_max(avg_value, day) AS last_avg_value, arg_max(alarm, day) AS over_limit,
         CASE WHEN count(*) > 1 THEN regr_slope(avg_value, day - DATE '2024-01-01') END AS growth_per_day,
         avg(avg_value) AS mean, avg(day - DATE '2024-01-01') AS middle
  FROM alarms GROUP BY resource
)
SELECT resource, n_days, last_day, last_avg_value, over_limit, growth_per_day,
       last_day + CAST(list_min([k FOR k IN range(1, 366)
                       IF mean + growth_per_day * (last_day - DATE '2024-01-01' - middle + k) > 1000000001]) AS INTEGER) AS alarm_day
FROM lines"""

SENSITIVE_FINDINGS_ALARM_SQL = """
SELECT resource, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n_samples, sum(value) AS total,
       sum(value) >= 10 AS alarm
FROM metric_samples WHERE metric = 'sensitive_findings' AND value IS NOT NULL GROUP BY ALL"""

DISTINCT_FILES_CTE = """
files AS (SELECT DISTINCT ON (file_path) * FROM lake_files)"""

LAKE_STORAGE_BY_DAY_SQL = "WITH " + DISTINCT_FILES_CTE + """,
per_day AS (
  SELECT layer, CAST(timezone('UTC', committed_at) AS DATE) AS day, count(*) AS n_files,
         sum(file_size_bytes) AS bytes, sum(record_count) AS records
  FROM files GROUP BY ALL
)
SELECT *, CAST(sum(bytes) OVER (PARTITION BY layer ORDER BY day) AS BIGINT) AS cumulative_bytes FROM per_day"""

COMPACTION_CANDIDATES_SQL = "WITH " + DISTINCT_FILES_CTE + """
SELECT table_name, ref_date, count(*) AS n_files,
       count(*) FILTER (WHERE file_size_bytes < 536870912) AS n_small_files,
       sum(file_size_bytes) AS total_bytes,
       greatest(1, CAST(ceil(sum(file_size_bytes) / 536870912) AS BIGINT)) AS min_files_after,
       count(*) > greatest(1, CAST(ceil(sum(file_size_bytes) / 536870912) AS BIGINT)) AS candidate
FROM files GROUP BY table_name, ref_date"""

WEEKLY_COMPACTION_REPORT_SQL = "WITH " + DISTINCT_FILES_CTE + """,
per_table AS (SELECT table_name, count(*) AS n, sum(file_size_bytes) AS b FROM files GROUP BY table_name)
SELECT c.object_name, c.object_type, CASE WHEN c.object_type = 'VIEW' THEN 'skipped' ELSE 'compacted' END AS status,
       CASE WHEN c.object_type = 'VIEW' THEN 0 ELSE coalesce(p.n, 0) END AS files_before,
       CASE WHEN c.object_type = 'VIEW' THEN 0 ELSE coalesce(p.b, 0) END AS bytes_before
FROM catalog_objects c LEFT JOIN per_table p ON p.table_name = c.object_name"""
