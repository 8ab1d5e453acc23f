-- Current detail answer per article; a current answer that is not JSON or has no product object gives no row.
WITH cur AS (
    SELECT article, arg_max_null(body, (fetched_at, response_id)) AS body
    FROM detail_responses GROUP BY article
), valid AS (
    SELECT article, json_extract(body, '$.data.product') AS p
    FROM cur WHERE json_valid(body)
)
SELECT article,
       json_extract_string(p, '$.code') AS code,
       json_extract_string(p, '$.url') AS url,
       json_extract_string(p, '$.sizeAndFit') AS size_and_fit,
       json_extract(p, '$.sizeAndFit') IS NULL AS size_absent
FROM valid
WHERE json_type(p) = 'OBJECT'
