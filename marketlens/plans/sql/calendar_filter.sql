-- Daily prices of 2021.
{daily}
SELECT ticker, date, close, volume FROM daily_prices WHERE year(date) = 2021
