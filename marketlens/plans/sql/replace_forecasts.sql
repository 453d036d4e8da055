-- The forecast table after replacing it with rows created on or after 2024-12-20, unless there are none.
WITH fresh AS (
  SELECT ticker, date, arima_forecast, sarima_forecast FROM forecast_log
  WHERE created_at >= TIMESTAMP '2024-12-20'
)
SELECT * FROM fresh
UNION ALL
SELECT ticker, date, arima_forecast, sarima_forecast FROM forecast_log WHERE NOT EXISTS (SELECT 1 FROM fresh)
