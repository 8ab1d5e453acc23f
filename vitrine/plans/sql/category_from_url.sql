-- Category of every seed: the piece after the first 'en/' of an HTML listing URL, as stored for JSON.
SELECT seed_id, source, url,
       CASE WHEN source = 'html' THEN string_split(url, 'en/')[2] ELSE category END AS category
FROM seeds
