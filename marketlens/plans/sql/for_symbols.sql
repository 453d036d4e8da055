-- Daily prices of symbol QVZ.
{daily}
SELECT ticker, date, close, volume FROM daily_prices WHERE ticker IN ('QVZ')
