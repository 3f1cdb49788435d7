-- Every value inside the published records by path and JSON type; array elements are called [].
WITH r AS (SELECT endpoint, row_number() OVER () AS id, CAST(record AS JSON) AS record FROM ({mirror_tenant_endpoints})),
t AS (
  SELECT r.endpoint, r.id,
         replace(substr(regexp_replace(j.fullkey, '\[[0-9]+\]', '[]', 'g'), 3), '"', '') AS path,
         CASE WHEN j.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(j.type) WHEN j.type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type
  FROM r, json_tree(r.record) j WHERE j.fullkey <> '$'
)
SELECT endpoint, path, json_type, count(*) AS occurrences, count(DISTINCT id) AS records
FROM t GROUP BY endpoint, path, json_type
