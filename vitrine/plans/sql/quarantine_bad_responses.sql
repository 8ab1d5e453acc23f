-- Every JSON response later jobs cannot use, with the reason.
SELECT 'search_responses' AS source_table, response_id, category AS key, fetched_at,
       CASE WHEN NOT json_valid(body) THEN 'invalid_json' ELSE 'no_hits' END AS reason
FROM search_responses
WHERE NOT json_valid(body) OR json_type(json_extract(body, '$.results[0].hits')) IS DISTINCT FROM 'ARRAY'
UNION ALL
SELECT 'detail_responses', response_id, article, fetched_at,
       CASE WHEN NOT json_valid(body) THEN 'invalid_json' ELSE 'no_product' END
FROM detail_responses
WHERE NOT json_valid(body) OR json_type(json_extract(body, '$.data.product')) IS DISTINCT FROM 'OBJECT'
