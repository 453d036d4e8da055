-- Average close, total volume and day count per symbol and calendar year.
{daily}
SELECT ticker, CAST(year(date) AS INTEGER) AS year, avg(close) AS avg_price,
       CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS n_days
FROM daily_prices GROUP BY ticker, year(date)
