-- Newest stored forecast per symbol.
SELECT ticker, date, strftime(date, '%Y-%m-%d') AS date_text, arima_forecast, sarima_forecast, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC, created_at DESC NULLS LAST,
                               arima_forecast DESC NULLS LAST, sarima_forecast DESC NULLS LAST) AS rn
  FROM forecast_log
) WHERE rn = 1
