-- Newest stored forecast per (ticker, date) against the first close of that date, per ticker.
{daily}
, newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY created_at DESC NULLS LAST,
                                 arima_forecast DESC NULLS LAST, sarima_forecast DESC NULLS LAST) AS rn
    FROM forecast_log) WHERE rn = 1
), scored AS (
  SELECT n.ticker, n.arima_forecast, n.sarima_forecast, d.close AS actual
  FROM newest n JOIN daily_prices d ON n.ticker = d.ticker AND n.date = d.date
  WHERE d.close IS NOT NULL
)
SELECT ticker, count(*) AS n_scored,
       avg(abs(arima_forecast - actual)) AS arima_mae, avg(abs(sarima_forecast - actual)) AS sarima_mae,
       avg(CASE WHEN actual != 0 THEN abs(arima_forecast - actual) / abs(actual) * 100.0 END) AS arima_mape,
       avg(CASE WHEN actual != 0 THEN abs(sarima_forecast - actual) / abs(actual) * 100.0 END) AS sarima_mape
FROM scored GROUP BY ticker
