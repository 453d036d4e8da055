-- Last daily date per symbol and the day after it.
{daily}
SELECT ticker, max(date) AS last_date, CAST(max(date) + INTERVAL 1 DAY AS DATE) AS date
FROM daily_prices GROUP BY ticker
