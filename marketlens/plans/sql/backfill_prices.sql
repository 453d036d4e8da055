-- Daily prices rebuilt from raw rows of the last 2,555 days (earliest landing per key).
WITH staged AS (
  SELECT ticker, TRY_CAST(substr(bar_time, 1, 19) AS TIMESTAMP) AS time, close, volume, landed_at FROM price_bars
), win AS (
  SELECT * FROM staged
  WHERE time BETWEEN TIMESTAMP '2025-01-01' - INTERVAL 2555 DAY AND TIMESTAMP '2025-01-01'
), raw AS (
  SELECT ticker, time, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, time
                                 ORDER BY landed_at NULLS LAST, close NULLS LAST, volume NULLS LAST) AS rn
    FROM win) WHERE rn = 1
), d AS (
  SELECT ticker, CAST(time AS DATE) AS date, close, volume,
         row_number() OVER (PARTITION BY ticker, CAST(time AS DATE) ORDER BY time, close NULLS LAST, volume NULLS LAST) AS rn
  FROM raw
)
SELECT ticker, date, close, volume FROM d WHERE rn = 1
