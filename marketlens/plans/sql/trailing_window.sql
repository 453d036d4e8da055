-- Daily prices from 730 days before 2025-01-01 on.
{daily}
SELECT ticker, date, close, volume FROM daily_prices WHERE date >= DATE '2025-01-01' - INTERVAL 730 DAY
