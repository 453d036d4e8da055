-- Staged rows between midnight of as_of - 2190 days and midnight of as_of - 1095 days, both included.
SELECT * FROM (
  SELECT ticker, TRY_CAST(substr(bar_time, 1, 19) AS TIMESTAMP) AS time, close, volume FROM price_bars
) WHERE time BETWEEN TIMESTAMP '2025-01-01' - INTERVAL 2190 DAY AND TIMESTAMP '2025-01-01' - INTERVAL 1095 DAY
