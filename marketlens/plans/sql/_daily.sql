WITH staged AS (
  SELECT ticker, TRY_CAST(substr(bar_time, 1, 19) AS TIMESTAMP) AS time, close, volume
  FROM price_bars
), daily AS (
  SELECT ticker, CAST(time AS DATE) AS date, close, volume,
         row_number() OVER (PARTITION BY ticker, CAST(time AS DATE)
                            ORDER BY time, close NULLS LAST, volume NULLS LAST) AS rn
  FROM staged WHERE time IS NOT NULL
), daily_prices AS (SELECT ticker, date, close, volume FROM daily WHERE rn = 1)
