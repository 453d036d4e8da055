-- Calendar fields of each daily date (ISO weeks).
{daily}
SELECT ticker, date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, CAST(weekofyear(date) AS INTEGER) AS week,
       strftime(date, '%Y') AS year_text
FROM daily_prices
