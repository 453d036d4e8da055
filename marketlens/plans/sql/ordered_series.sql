-- Daily rows numbered in date order per symbol.
{daily}
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY date) AS INTEGER) AS row_num, date, close, volume
FROM daily_prices
