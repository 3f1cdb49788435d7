-- Rows, live rows and tombstones per published slice.
SELECT tenant, endpoint, slice_date, count(*) AS rows, count(*) FILTER (WHERE is_deleted IS DISTINCT FROM 1) AS live_rows,
       count(*) FILTER (WHERE is_deleted = 1) AS deleted_rows
FROM ({mirror_tenant_endpoints}) GROUP BY ALL
