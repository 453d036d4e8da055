-- Chunk count, largest chunk index and ledger presence per filing key.
WITH c AS (
  SELECT business, date, count(*) AS n_chunks, max(metadata.chunk_index) AS max_chunk_index
  FROM chunk_store GROUP BY business, date
), l AS (SELECT DISTINCT business, date FROM filing_ledger)
SELECT coalesce(c.business, l.business) AS business, coalesce(c.date, l.date) AS date,
       CAST(coalesce(c.n_chunks, 0) AS BIGINT) AS n_chunks, c.max_chunk_index,
       l.business IS NOT NULL AS in_ledger
FROM c FULL OUTER JOIN l ON c.business = l.business AND c.date = l.date
