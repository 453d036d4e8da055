-- Raw prices staged before 2024-12-01 plus later landings with unseen (ticker, time).
WITH staged AS (
  SELECT ticker, TRY_CAST(substr(bar_time, 1, 19) AS TIMESTAMP) AS time, close, volume, landed_at,
         landed_at < TIMESTAMPTZ '2024-12-01 00:00:00+00' AS early
  FROM price_bars
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY early, ticker, time
                               ORDER BY landed_at NULLS LAST, close NULLS LAST, volume NULLS LAST) AS rn
  FROM staged WHERE time IS NOT NULL
), old AS (SELECT ticker, time, close, volume FROM firsts WHERE early AND rn = 1),
batch AS (SELECT ticker, time, close, volume FROM firsts WHERE NOT early AND rn = 1)
SELECT * FROM old
UNION ALL
SELECT * FROM batch b WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.ticker = b.ticker AND o.time = b.time)
