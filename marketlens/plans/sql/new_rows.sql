-- Daily rows of all landings whose key is absent from the daily rows of landings before 2024-12-01.
WITH staged AS (
  SELECT ticker, TRY_CAST(substr(bar_time, 1, 19) AS TIMESTAMP) AS time, close, volume, landed_at FROM price_bars
), d_all AS (
  SELECT ticker, CAST(time AS DATE) AS date, close, volume,
         row_number() OVER (PARTITION BY ticker, CAST(time AS DATE) ORDER BY time, close NULLS LAST, volume NULLS LAST) AS rn
  FROM staged WHERE time IS NOT NULL
), d_old AS (
  SELECT ticker, CAST(time AS DATE) AS date
  FROM staged WHERE time IS NOT NULL AND landed_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'
)
SELECT ticker, date, close, volume FROM d_all
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM d_old o WHERE o.ticker = d_all.ticker AND o.date = d_all.date)
