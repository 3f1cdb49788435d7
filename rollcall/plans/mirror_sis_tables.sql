-- Records of each expected page's latest good page response.
WITH m AS ({sis_page_manifest}),
p AS (
  SELECT instance, table_name, query_expression, page, body FROM sis_responses
  WHERE kind = 'page' AND http_status = 200 AND json_valid(body)
    AND json_type(CASE WHEN json_valid(body) THEN body END, '$.record') = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY instance, table_name, query_expression, page ORDER BY fetched_at DESC, response_id DESC) = 1
),
x AS (
  SELECT m.instance, m.table_name, m.query_expression, m.page, unnest(json_extract(p.body, '$.record[*]')) AS e
  FROM m JOIN p ON m.instance = p.instance AND m.table_name = p.table_name
    AND m.query_expression IS NOT DISTINCT FROM p.query_expression AND m.page = p.page
)
SELECT instance, table_name, query_expression,
       regexp_replace(query_expression, '[^A-Za-z0-9-]', '', 'g') AS slice_key, page,
       CAST(json_extract(e, '$.id') AS BIGINT) AS record_id,
       CAST(json_extract(e, '$.tables.' || table_name) AS MAP(VARCHAR, VARCHAR)) AS fields
FROM x
