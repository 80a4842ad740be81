"""Reference SQL (DuckDB dialect) for the feed and quote jobs, over views named after the landed
tables. Tests run these in DuckDB and compare them with the Spark jobs."""

# Shared common table expressions: decoded ticks, trades and minute quotes.
TICKS_CTE = """
bar_msgs AS (
  SELECT msg_id, timezone('UTC', received_at) AS received_at, value::JSON AS j
  FROM bar_feed
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.bars') = 'OBJECT'
),
bar_entries AS (
  SELECT msg_id, received_at, j, unnest(json_keys(j, '$.bars')) AS pair FROM bar_msgs
),
ticks AS (
  SELECT msg_id, received_at, pair,
         CASE WHEN strpos(pair, '/') > 0 THEN substr(pair, 1, strpos(pair, '/') - 1) ELSE pair END AS asset_id,
         CASE WHEN strpos(pair, '/') > 0 THEN split_part(pair, '/', 2) END AS asset_type,
         TRY_CAST(json_extract_string(json_extract(j, '$.bars'), '$."' || pair || '".c') AS DOUBLE) AS price_crypto,
         timezone('UTC', TRY_CAST(json_extract_string(json_extract(j, '$.bars'), '$."' || pair || '".t') AS TIMESTAMPTZ)) AS event_time
  FROM bar_entries
)"""

TRADES_CTE = """
trade_msgs AS (
  SELECT msg_id, timezone('UTC', received_at) AS received_at,
         CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM trade_feed
),
trades AS (
  SELECT msg_id, received_at,
         TRY_CAST(json_extract_string(j, '$.transaction_id') AS BIGINT) AS transaction_id,
         json_extract_string(j, '$.document_id') AS document_id,
         json_extract_string(j, '$.asset_id') AS asset_id,
         json_extract_string(j, '$.asset_type') AS asset_type,
         try_strptime(json_extract_string(j, '$.transaction_timestamp'), '%Y-%m-%d %H:%M:%S') AS transaction_timestamp,
         json_extract_string(j, '$.trade_type') AS trade_type,
         TRY_CAST(json_extract_string(j, '$.quantity') AS INTEGER) AS quantity,
         CAST(try_strptime(json_extract_string(j, '$.ref_date'), '%Y-%m-%d') AS DATE) AS ref_date
  FROM trade_msgs
)"""

QUOTES_CTE = TICKS_CTE + """,
quote_groups AS (
  SELECT asset_id, asset_type, date_trunc('minute', event_time) AS start_window, max(price_crypto) AS price_crypto
  FROM ticks WHERE event_time IS NOT NULL GROUP BY ALL
),
quotes AS (
  SELECT asset_id, asset_type, start_window, start_window + INTERVAL 1 MINUTE AS end_window, price_crypto,
         CAST(start_window AS DATE) AS ref_date
  FROM quote_groups
)"""

BAR_TICKS_SQL = "WITH " + TICKS_CTE + "\nSELECT * FROM ticks"

TRADE_RECORDS_SQL = "WITH " + TRADES_CTE + """
SELECT msg_id, transaction_id, document_id, asset_id, asset_type, transaction_timestamp, trade_type, quantity, ref_date
FROM trades"""

MINUTE_QUOTES_SQL = "WITH " + QUOTES_CTE + "\nSELECT * FROM quotes"

HOURLY_QUOTES_SQL = "WITH " + TICKS_CTE + """
SELECT asset_id, asset_type, date_trunc('hour', event_time) AS start_window,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS end_window, max(price_crypto) AS price_crypto,
       count(DISTINCT date_trunc('minute', event_time)) AS n_minutes, CAST(date_trunc('hour', event_time) AS DATE) AS ref_date
FROM ticks WHERE event_time IS NOT NULL GROUP BY asset_id, asset_type, date_trunc('hour', event_time)"""

SERVING_DOCUMENTS_SQL = "WITH " + QUOTES_CTE + """
SELECT asset_id, asset_type, strftime(start_window, '%H:%M') AS start_window, price_crypto,
       strftime(start_window, '%Y-%m-%d') AS ref_date
FROM quotes"""

USD_SERVING_DOCUMENTS_SQL = SERVING_DOCUMENTS_SQL + "\nWHERE upper(asset_type) = 'USD'"

QUOTES_IN_PERIOD_SQL = "WITH " + QUOTES_CTE + """
SELECT * FROM quotes
WHERE start_window >= TIMESTAMP '2024-05-10 00:00:00' AND start_window < TIMESTAMP '2024-05-11 00:00:00'"""

LATEST_QUOTES_SQL = "WITH " + QUOTES_CTE + """
SELECT asset_id, asset_type, arg_max(start_window, start_window) AS start_window,
       arg_max(price_crypto, start_window) AS price_crypto, count(*) AS n_windows
FROM quotes WHERE price_crypto IS NOT NULL GROUP BY asset_id, asset_type"""

LATE_BAR_TICKS_SQL = "WITH " + TICKS_CTE + """,
timed AS (SELECT * FROM ticks WHERE event_time IS NOT NULL),
arrivals AS (SELECT received_at, max(event_time) AS m FROM timed GROUP BY received_at),
prior AS (
  SELECT received_at, max(m) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM arrivals
)
SELECT t.msg_id, t.pair, t.received_at, t.event_time, p.prior_max,
       CAST(floor(epoch_us(p.prior_max - t.event_time) / 1000000) AS BIGINT) AS lateness_seconds
FROM timed t JOIN prior p USING (received_at)
WHERE p.prior_max IS NOT NULL
  AND date_trunc('minute', t.event_time) + INTERVAL 1 MINUTE <= p.prior_max - INTERVAL 2 MINUTE"""

UNPARSED_BAR_MESSAGES_SQL = """
SELECT msg_id, timezone('UTC', received_at) AS received_at,
       CASE WHEN value IS NULL THEN 'null'
            WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'not_json'
            WHEN json_type(value, '$.bars') IS DISTINCT FROM 'OBJECT' THEN 'no_bars'
            ELSE 'empty' END AS reason
FROM bar_feed
WHERE value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT'
   OR json_type(value, '$.bars') IS DISTINCT FROM 'OBJECT' OR json_keys(value, '$.bars') = []"""

UNPARSED_TRADE_MESSAGES_SQL = "WITH " + TRADES_CTE + """,
checked AS (
  SELECT t.msg_id, t.received_at,
         CASE WHEN m.j IS NULL THEN 'unreadable'
              WHEN transaction_id IS NULL THEN 'no_transaction_id'
              WHEN transaction_timestamp IS NULL THEN 'bad_timestamp'
              WHEN ref_date IS NULL THEN 'bad_date'
              WHEN ref_date <> CAST(transaction_timestamp AS DATE) THEN 'date_mismatch'
              WHEN trade_type IS NULL OR trade_type NOT IN ('BUY', 'SELL') THEN 'bad_side'
              WHEN quantity IS NULL THEN 'no_quantity' END AS reason
  FROM trades t JOIN trade_msgs m USING (msg_id)
)
SELECT * FROM checked WHERE reason IS NOT NULL"""

REPEATED_TRADE_IDS_SQL = "WITH " + TRADES_CTE + """
SELECT transaction_id, count(*) AS n_rows,
       count(DISTINCT (document_id, asset_id, asset_type, transaction_timestamp, trade_type, quantity, ref_date)) AS n_versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM trades WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2"""

FEED_MINUTE_COVERAGE_SQL = "WITH " + TICKS_CTE + """
SELECT asset_id, asset_type, CAST(event_time AS DATE) AS day, count(DISTINCT msg_id) AS n_messages,
       count(*) AS n_ticks, count(DISTINCT date_trunc('minute', event_time)) AS n_minutes,
       count(DISTINCT CASE WHEN price_crypto IS NOT NULL THEN date_trunc('minute', event_time) END) AS n_priced_minutes
FROM ticks WHERE event_time IS NOT NULL GROUP BY asset_id, asset_type, CAST(event_time AS DATE)"""

TRADE_PARTITION_COUNTS_SQL = "WITH " + TRADES_CTE + """
SELECT ref_date, count(*) AS n_rows,
       count(*) FILTER (WHERE transaction_timestamp IS NULL
                        OR CAST(transaction_timestamp AS DATE) IS DISTINCT FROM ref_date) AS n_misfiled,
       min(transaction_timestamp) AS min_ts, max(transaction_timestamp) AS max_ts
FROM trades GROUP BY ref_date"""

BAR_ARRIVAL_DELAY_COUNTS_SQL = "WITH " + TICKS_CTE + """
SELECT asset_id, asset_type, CAST(event_time AS DATE) AS day, count(*) AS n_ticks,
       max(epoch_us(received_at - event_time) / 1000000) AS delay_max_seconds,
       count(*) FILTER (WHERE received_at > date_trunc('minute', event_time) + INTERVAL 3 MINUTE) AS n_after_close
FROM ticks WHERE event_time IS NOT NULL AND received_at IS NOT NULL GROUP BY ALL"""

QUOTES_BY_PROCESSING_DATE_SQL = "WITH " + QUOTES_CTE + """
SELECT asset_id, asset_type, start_window, end_window, price_crypto, current_date AS ref_date FROM quotes"""

QUOTE_GAPS_SQL = "WITH " + TICKS_CTE + """,
pair_minutes AS (
  SELECT asset_id, asset_type, date_trunc('minute', event_time) AS minute, count(*) AS n_ticks, count(price_crypto) > 0 AS priced
  FROM ticks WHERE event_time IS NOT NULL GROUP BY ALL
),
followed AS (
  SELECT *, lead(minute) OVER (PARTITION BY asset_id, asset_type ORDER BY minute) AS next FROM pair_minutes
),
session_minutes AS (
  SELECT asset_id, asset_type, minute, n_ticks, priced FROM pair_minutes
  UNION ALL
  SELECT asset_id, asset_type, unnest(generate_series(minute + INTERVAL 1 MINUTE, next - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)), 0, false
  FROM followed WHERE next <= minute + INTERVAL 10 MINUTE AND next > minute + INTERVAL 1 MINUTE
),
priced_pairs AS (SELECT minute, count(*) AS n FROM pair_minutes WHERE priced GROUP BY minute)
SELECT asset_id, asset_type, minute, n_ticks, coalesce(n, 0) AS n_pairs_priced,
       CASE WHEN n IS NULL THEN 'outage' WHEN n_ticks > 0 THEN 'unpriced' ELSE 'quiet' END AS cause
FROM session_minutes LEFT JOIN priced_pairs USING (minute) WHERE NOT priced"""

BAR_NUMBER = """TRY_CAST(json_extract_string(json_extract(j, '$.bars'), '$."' || pair || '".{0}') AS DOUBLE) AS {0}"""

DAILY_CANDLES_SQL = "WITH " + TICKS_CTE + f""",
first_sent AS (
  SELECT * FROM bar_entries
  QUALIFY row_number() OVER (PARTITION BY CAST(j AS VARCHAR), pair ORDER BY received_at, msg_id) = 1
),
bars AS (
  SELECT received_at, msg_id, pair, {", ".join(BAR_NUMBER.format(name) for name in ("o", "h", "l", "c", "v", "n", "vw"))},
         timezone('UTC', TRY_CAST(json_extract_string(json_extract(j, '$.bars'), '$."' || pair || '".t') AS TIMESTAMPTZ)) AS event_time
  FROM first_sent
),
last_bars AS (
  SELECT *, date_trunc('minute', event_time) AS minute FROM bars WHERE event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pair, date_trunc('minute', event_time) ORDER BY received_at DESC, msg_id DESC) = 1
)
SELECT pair, CAST(minute AS DATE) AS day, count(*) AS n_minutes,
       arg_min(o, minute) FILTER (WHERE o IS NOT NULL) AS open, max(h) AS high, min(l) AS low,
       arg_max(c, minute) FILTER (WHERE c IS NOT NULL) AS close, sum(v) AS volume, sum(n) AS n_trades,
       sum(vw * v) / nullif(sum(v) FILTER (WHERE vw IS NOT NULL), 0) AS vwap
FROM last_bars GROUP BY ALL"""
