-- Saved state after applying every change in arrival order.
WITH p AS (
  SELECT DISTINCT table_id, poll_id, polled_at, received_at, CAST(last_modified_time AS VARCHAR) AS stamp
  FROM table_versions WHERE last_modified_time IS NOT NULL
), o AS (
  SELECT p.*, lag(stamp, 1, coalesce(s.saved_stamp, '0')) OVER (PARTITION BY p.table_id ORDER BY received_at, poll_id) AS previous_stamp
  FROM p LEFT JOIN version_state s ON p.table_id = s.table_id
), c AS (
  SELECT table_id, arg_max(stamp, (received_at, poll_id)) AS last_new, count(*) AS changes
  FROM o WHERE stamp <> previous_stamp GROUP BY table_id
), t AS (SELECT table_id FROM table_versions UNION SELECT table_id FROM version_state)
SELECT t.table_id, coalesce(c.last_new, s.saved_stamp, '0') AS saved_stamp, CAST(coalesce(c.changes, 0) AS BIGINT) AS changes
FROM t LEFT JOIN c ON t.table_id = c.table_id LEFT JOIN version_state s ON t.table_id = s.table_id
