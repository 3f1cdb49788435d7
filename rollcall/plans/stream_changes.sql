-- A poll is a change when its stamp differs from the stamp of the table's previous poll in arrival order.
WITH p AS (
  SELECT DISTINCT table_id, poll_id, polled_at, received_at, CAST(last_modified_time AS VARCHAR) AS stamp
  FROM table_versions WHERE last_modified_time IS NOT NULL
), o AS (
  SELECT p.*, lag(stamp, 1, coalesce(s.saved_stamp, '0')) OVER (PARTITION BY p.table_id ORDER BY received_at, poll_id) AS previous_stamp
  FROM p LEFT JOIN version_state s ON p.table_id = s.table_id
)
SELECT table_id, poll_id, polled_at, previous_stamp, stamp AS new_stamp FROM o WHERE stamp <> previous_stamp
