-- Days whose first bar has a revised close or volume: its first version against its latest values.
WITH staged AS (
  SELECT ticker, TRY_CAST(substr(bar_time, 1, 19) AS TIMESTAMP) AS time, close, volume, landed_at
  FROM price_bars
), versions AS (
  SELECT *, CAST(time AS DATE) AS date,
         rank() OVER (PARTITION BY ticker, CAST(time AS DATE) ORDER BY time) AS bar,
         row_number() OVER (PARTITION BY ticker, time ORDER BY landed_at NULLS LAST, close NULLS LAST, volume NULLS LAST) AS oldest,
         row_number() OVER (PARTITION BY ticker, time ORDER BY close IS NULL, landed_at DESC NULLS LAST, close) AS newest_close,
         row_number() OVER (PARTITION BY ticker, time ORDER BY volume IS NULL, landed_at DESC NULLS LAST, volume) AS newest_volume
  FROM staged WHERE time IS NOT NULL
), days AS (
  SELECT ticker, date,
         max(close) FILTER (oldest = 1) AS old_close, max(close) FILTER (newest_close = 1) AS new_close,
         max(volume) FILTER (oldest = 1) AS old_volume, max(volume) FILTER (newest_volume = 1) AS new_volume
  FROM versions WHERE bar = 1 GROUP BY ticker, date
)
SELECT * FROM days WHERE old_close IS DISTINCT FROM new_close OR old_volume IS DISTINCT FROM new_volume
