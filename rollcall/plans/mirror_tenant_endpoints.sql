-- Published tenant rows: per slice the latest good response yielding rows, data rows tagged, tombstones appended.
WITH v AS (
  SELECT response_id, tenant, endpoint, sdt, fetched_at, http_status,
         CASE WHEN json_valid(body) THEN body END AS jb
  FROM tenant_responses
), meta AS (
  SELECT response_id, tenant, endpoint, fetched_at,
         CASE WHEN endpoint IN ('behavior', 'daily-attendance', 'class-attendance', 'master-attendance') THEN sdt END AS slice_date,
         json_array_length(jb, '$.data') + coalesce(json_array_length(jb, '$.deleted_data'), 0) AS n
  FROM v WHERE http_status = 200 AND json_type(jb) = 'OBJECT' AND json_type(jb, '$.data') = 'ARRAY'
), pick AS (
  SELECT response_id, slice_date FROM meta WHERE n > 0
  QUALIFY row_number() OVER (PARTITION BY tenant, endpoint, slice_date ORDER BY fetched_at DESC, response_id DESC) = 1
), c AS (
  SELECT r.response_id, r.tenant, r.endpoint, pick.slice_date, CAST(r.body AS JSON) AS j,
         list_contains(json_keys(CAST(r.body AS JSON)), 'deleted_data') AS has_deleted
  FROM tenant_responses r JOIN pick ON r.response_id = pick.response_id
), live AS (
  SELECT tenant, endpoint, slice_date, response_id, has_deleted, unnest(json_extract(j, '$.data[*]')) AS e FROM c
), dead AS (
  SELECT tenant, endpoint, slice_date, response_id, unnest(json_extract(j, '$.deleted_data[*]')) AS e FROM c
)
SELECT tenant, endpoint, slice_date, response_id, CAST(CASE WHEN has_deleted THEN 0 END AS INTEGER) AS is_deleted,
       tenant AS school_name, CAST(e AS VARCHAR) AS record
FROM live
UNION ALL
SELECT tenant, endpoint, slice_date, response_id, 1, json_extract_string(e, '$.school_name'), CAST(e AS VARCHAR)
FROM dead
