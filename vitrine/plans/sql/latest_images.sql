-- Current image per URL (greatest fetched_at, then capture_id) with its size and fetch count.
SELECT url,
       arg_max_null(capture_id, (fetched_at, capture_id)) AS capture_id,
       arg_max_null(mime, (fetched_at, capture_id)) AS mime,
       arg_max_null(content, (fetched_at, capture_id)) AS content,
       octet_length(arg_max_null(content, (fetched_at, capture_id)))::INTEGER AS n_bytes,
       count(*) AS n_fetches
FROM image_captures
GROUP BY url
