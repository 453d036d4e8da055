-- Daily rows of symbols with at least two rows.
{daily}
SELECT ticker, date, close, volume FROM (
  SELECT *, count(*) OVER (PARTITION BY ticker) AS n FROM daily_prices
) WHERE n >= 2
