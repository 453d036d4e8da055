-- Each symbol's daily rows of its last two calendar years.
{daily}
SELECT ticker, date, close, volume FROM (
  SELECT *, max(year(date)) OVER (PARTITION BY ticker) AS last_year FROM daily_prices
) WHERE year(date) > last_year - 2
