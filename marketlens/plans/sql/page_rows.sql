-- Rows 1 to 500 of the daily table ordered by ticker, date.
{daily}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY ticker, date) AS row_num, ticker, date, close, volume FROM daily_prices
) WHERE row_num BETWEEN 1 AND 500
