-- Filing keys with stored chunks but no ledger row.
SELECT business, date, count(*) AS n_chunks FROM chunk_store c
WHERE NOT EXISTS (SELECT 1 FROM filing_ledger l WHERE l.business = c.business AND l.date = c.date)
GROUP BY business, date
