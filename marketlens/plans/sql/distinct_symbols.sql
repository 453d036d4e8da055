-- Distinct symbols in code-point order, numbered.
SELECT CAST(row_number() OVER (ORDER BY ticker) AS INTEGER) AS position, ticker
FROM (SELECT DISTINCT ticker FROM price_bars WHERE ticker IS NOT NULL)
