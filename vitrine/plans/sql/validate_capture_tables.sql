-- Rows and bad rows per captured table: NULL or repeated id, a NULL required column, an unknown seed source.
WITH seeds_n AS (SELECT *, count(*) OVER (PARTITION BY seed_id) AS n FROM seeds),
pages_n AS (SELECT *, count(*) OVER (PARTITION BY capture_id) AS n FROM page_captures),
search_n AS (SELECT *, count(*) OVER (PARTITION BY response_id) AS n FROM search_responses),
detail_n AS (SELECT *, count(*) OVER (PARTITION BY response_id) AS n FROM detail_responses),
texts_n AS (SELECT *, count(*) OVER (PARTITION BY capture_id) AS n FROM translation_captures),
images_n AS (SELECT *, count(*) OVER (PARTITION BY capture_id) AS n FROM image_captures)
SELECT 'seeds' AS table_name, count(*) AS n_rows,
       count(*) FILTER (WHERE seed_id IS NULL OR n > 1 OR url IS NULL OR source IS NULL OR source NOT IN ('html', 'json')) AS n_bad
FROM seeds_n
UNION ALL
SELECT 'page_captures', count(*),
       count(*) FILTER (WHERE capture_id IS NULL OR n > 1 OR url IS NULL OR fetched_at IS NULL OR html IS NULL)
FROM pages_n
UNION ALL
SELECT 'search_responses', count(*),
       count(*) FILTER (WHERE response_id IS NULL OR n > 1 OR category IS NULL OR body IS NULL)
FROM search_n
UNION ALL
SELECT 'detail_responses', count(*),
       count(*) FILTER (WHERE response_id IS NULL OR n > 1 OR article IS NULL OR body IS NULL)
FROM detail_n
UNION ALL
SELECT 'translation_captures', count(*),
       count(*) FILTER (WHERE capture_id IS NULL OR n > 1 OR src_lang IS NULL OR dst_lang IS NULL OR text IS NULL OR html IS NULL)
FROM texts_n
UNION ALL
SELECT 'image_captures', count(*),
       count(*) FILTER (WHERE capture_id IS NULL OR n > 1 OR url IS NULL OR content IS NULL)
FROM images_n
