-- One row per hit of each category's current search response, absent and JSON null kept apart.
WITH cur AS (
    SELECT category, arg_max_null(body, (fetched_at, response_id)) AS body
    FROM search_responses GROUP BY category
), arr AS (
    SELECT category, json_extract(body, '$.results[0].hits') AS h
    FROM cur WHERE json_valid(body)
), hits AS (
    SELECT category, json_extract(h, '$[*]') AS l FROM arr WHERE json_type(h) = 'ARRAY'
), ex AS (
    SELECT category, (generate_subscripts(l, 1) - 1)::INTEGER AS pos, unnest(l) AS hit FROM hits
)
SELECT category, pos,
       json_extract_string(hit, '$.style_ref') AS style_ref,
       json_extract_string(hit, '$.title') AS title,
       json_extract(hit, '$.title') IS NULL AS title_absent,
       json_extract_string(hit, '$.subtitle') AS subtitle,
       json_extract(hit, '$.subtitle') IS NULL AS subtitle_absent,
       json_extract_string(hit, '$.color.code') AS color_code,
       json_type(json_extract(hit, '$.color')) IS DISTINCT FROM 'OBJECT' AS color_absent,
       json_extract_string(hit, '$.color.group') AS color_group,
       json_extract(hit, '$.color.group') IS NULL AS group_absent,
       CAST(json_extract(hit, '$.namespaces') AS VARCHAR[]) AS namespaces,
       json_extract_string(hit, '$.type') AS type
FROM ex
