-- Headline polls flattened to one row per article.
WITH a AS (SELECT ticker, unnest(news) AS a FROM news_feed)
SELECT ticker, make_timestamp(a.provider_publish_time * 1000000) AS news_time,
       coalesce(a.title, '') AS title, coalesce(a.link, '') AS url, coalesce(a.publisher, '') AS source
FROM a WHERE a.provider_publish_time IS NOT NULL
