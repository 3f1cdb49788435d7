-- Pages of every slice from its latest good count response, with the rows each page should hold.
WITH c AS (
  SELECT instance, table_name, query_expression, page_size, CAST(json_extract(body, '$.count') AS BIGINT) AS n
  FROM sis_responses
  WHERE kind = 'count' AND http_status = 200 AND json_valid(body)
    AND json_type(CASE WHEN json_valid(body) THEN body END, '$.count') IN ('UBIGINT', 'BIGINT')
  QUALIFY row_number() OVER (PARTITION BY instance, table_name, query_expression ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT instance, table_name, query_expression, CAST(p.page AS INTEGER) AS page,
       CAST(CASE WHEN p.page < ceil(n / page_size) THEN page_size ELSE n - (ceil(n / page_size) - 1) * page_size END AS BIGINT) AS rows_expected
FROM c, generate_series(1, CAST(ceil(n / page_size) AS BIGINT)) p(page)
WHERE n > 0
