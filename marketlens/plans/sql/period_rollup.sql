-- Monthly average close, total volume and day count per symbol.
{daily}
SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS period_start, avg(close) AS avg_close,
       CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS n_days
FROM daily_prices GROUP BY ticker, date_trunc('month', date)
