-- Thirteen 180-day slices of staged rows, bounds included, duplicates kept.
WITH staged AS (
  SELECT ticker, TRY_CAST(substr(bar_time, 1, 19) AS TIMESTAMP) AS time, close, volume FROM price_bars
), slices AS (SELECT CAST(i AS INTEGER) AS slice FROM range(1, 14) t(i))
SELECT s.slice, ticker, time, close, volume FROM slices s JOIN staged
  ON staged.time BETWEEN TIMESTAMP '2025-01-01' - to_days(180 * (s.slice + 1))
                     AND TIMESTAMP '2025-01-01' - to_days(180 * s.slice)
