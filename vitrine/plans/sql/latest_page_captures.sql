-- Current capture per URL (greatest fetched_at, then capture_id, any status) and the URL's capture count.
SELECT url,
       arg_max_null(capture_id, (fetched_at, capture_id)) AS capture_id,
       max(fetched_at) AS fetched_at,
       arg_max_null(status, (fetched_at, capture_id)) AS status,
       arg_max_null(html, (fetched_at, capture_id)) AS html,
       count(*) AS n_captures
FROM page_captures
GROUP BY url
