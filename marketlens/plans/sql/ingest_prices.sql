-- Landed bars as staged rows, repeats kept.
SELECT ticker, TRY_CAST(substr(bar_time, 1, 19) AS TIMESTAMP) AS time, close, volume
FROM price_bars WHERE TRY_CAST(substr(bar_time, 1, 19) AS TIMESTAMP) IS NOT NULL
