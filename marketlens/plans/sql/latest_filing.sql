-- Newest 10-K per symbol and UTC filing year, with the number of distinct filings.
WITH k AS (
  SELECT ticker, CAST(year(filed_at AT TIME ZONE 'UTC') AS INTEGER) AS year, filed_at, link
  FROM filing_sections WHERE form_type = '10-K'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, year ORDER BY filed_at DESC, link DESC NULLS LAST) AS rn,
         count(DISTINCT link) OVER (PARTITION BY ticker, year) AS n_filings
  FROM k
)
SELECT ticker, year, filed_at, link, n_filings FROM ranked WHERE rn = 1
