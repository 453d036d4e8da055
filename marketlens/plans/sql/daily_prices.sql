-- First bar of each symbol and calendar day.
{daily}
SELECT ticker, date, close, volume FROM daily_prices
