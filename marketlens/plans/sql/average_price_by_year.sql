-- Average daily close by company in 2021.
{daily}
SELECT ticker, avg(close) AS avg_price FROM daily_prices WHERE year(date) = 2021 GROUP BY ticker
