-- Article key of each listed hit: style_ref, '_', color.code; NULL when a part is missing.
WITH cur AS (
    SELECT category, arg_max_null(body, (fetched_at, response_id)) AS body
    FROM search_responses GROUP BY category
), arr AS (
    SELECT category, json_extract(body, '$.results[0].hits') AS h
    FROM cur WHERE json_valid(body)
), hits AS (
    SELECT category, json_extract(h, '$[*]') AS l FROM arr WHERE json_type(h) = 'ARRAY'
), ex AS (
    SELECT category, (generate_subscripts(l, 1) - 1)::INTEGER AS orig_pos, unnest(l) AS hit FROM hits
), ns AS (
    SELECT category, flatten(list(coalesce(namespaces, []))) AS wanted
    FROM seeds WHERE source = 'json' AND category IS NOT NULL GROUP BY category
), kept AS (
    SELECT ex.category, ex.orig_pos, ex.hit,
           (row_number() OVER (PARTITION BY ex.category ORDER BY ex.orig_pos) - 1)::INTEGER AS pos
    FROM ex JOIN ns ON ex.category = ns.category
    WHERE json_extract_string(ex.hit, '$.type') = 'PRODUCT'
      AND len(list_intersect(CAST(json_extract(ex.hit, '$.namespaces') AS VARCHAR[]), ns.wanted)) > 0
)
SELECT category, pos,
       json_extract_string(hit, '$.style_ref') AS style_ref,
       json_extract_string(hit, '$.color.code') AS color_code,
       json_extract_string(hit, '$.style_ref') || '_' || json_extract_string(hit, '$.color.code') AS article
FROM kept WHERE pos < 1000
