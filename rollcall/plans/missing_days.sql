-- Tenant, day endpoint and day since 2023-08-14 without a good response.
WITH grid AS (
  SELECT t.tenant, e.endpoint, CAST(d.day AS DATE) AS day
  FROM (SELECT DISTINCT tenant FROM tenant_responses) t,
       (VALUES ('behavior'), ('daily-attendance'), ('class-attendance'), ('master-attendance')) e(endpoint),
       generate_series(DATE '2023-08-14', DATE '2024-01-30', INTERVAL 1 DAY) d(day)
), loaded AS (
  SELECT DISTINCT tenant, endpoint, sdt FROM tenant_responses
  WHERE http_status = 200 AND json_valid(body)
    AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
    AND json_type(CASE WHEN json_valid(body) THEN body END, '$.data') = 'ARRAY'
)
SELECT g.* FROM grid g WHERE NOT EXISTS (
  SELECT 1 FROM loaded l WHERE l.tenant = g.tenant AND l.endpoint = g.endpoint AND l.sdt = g.day)
