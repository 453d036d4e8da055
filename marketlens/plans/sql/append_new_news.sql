-- Headlines polled before 2024-07-01 plus later polls' unseen (ticker, news_time, title).
WITH a AS (SELECT ticker, polled_at, unnest(news) AS a FROM news_feed),
flat AS (
  SELECT ticker, polled_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' AS early, polled_at,
         make_timestamp(a.provider_publish_time * 1000000) AS news_time,
         coalesce(a.title, '') AS title, coalesce(a.link, '') AS url, coalesce(a.publisher, '') AS source
  FROM a WHERE a.provider_publish_time IS NOT NULL
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY early, ticker, news_time, title
                               ORDER BY polled_at NULLS LAST, url NULLS LAST, source NULLS LAST) AS rn
  FROM flat
), old AS (SELECT ticker, news_time, title, url, source FROM firsts WHERE early AND rn = 1),
batch AS (SELECT ticker, news_time, title, url, source FROM firsts WHERE NOT early AND rn = 1)
SELECT * FROM old
UNION ALL
SELECT * FROM batch b WHERE NOT EXISTS (
  SELECT 1 FROM old o WHERE o.ticker = b.ticker AND o.news_time = b.news_time AND o.title = b.title)
