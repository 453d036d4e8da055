-- Average close and volume per symbol and year over raw rows (earliest landing per key).
WITH staged AS (
  SELECT ticker, TRY_CAST(substr(bar_time, 1, 19) AS TIMESTAMP) AS time, close, volume,
         row_number() OVER (PARTITION BY ticker, TRY_CAST(substr(bar_time, 1, 19) AS TIMESTAMP)
                            ORDER BY landed_at NULLS LAST, close NULLS LAST, volume NULLS LAST) AS rn
  FROM price_bars
)
SELECT ticker, CAST(year(time) AS INTEGER) AS year, avg(close) AS avg_close, avg(CAST(volume AS DOUBLE)) AS avg_volume
FROM staged WHERE rn = 1 AND time IS NOT NULL GROUP BY ticker, year(time)
