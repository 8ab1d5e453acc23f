-- Size text for print: '<br />' and the size-chart sentence deleted, newlines to spaces; missing gives '--'.
WITH cur AS (
    SELECT article, arg_max_null(body, (fetched_at, response_id)) AS body
    FROM detail_responses GROUP BY article
), valid AS (
    SELECT article, json_extract(body, '$.data.product') AS p
    FROM cur WHERE json_valid(body)
)
SELECT article,
       coalesce(replace(replace(replace(json_extract_string(p, '$.sizeAndFit'), '<br />', ''),
                                'Подробную информацию см. в размерной сетке.', ''), chr(10), ' '), '--') AS size_clean
FROM valid
WHERE json_type(p) = 'OBJECT'
