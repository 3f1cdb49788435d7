-- Latest stamp per watched table against its saved stamp.
WITH cur AS (
  SELECT table_id, arg_max(last_modified_time, (polled_at, poll_id)) AS stamp
  FROM table_versions WHERE last_modified_time IS NOT NULL GROUP BY table_id
)
SELECT c.table_id, CAST(c.stamp AS VARCHAR) AS current_stamp, coalesce(s.saved_stamp, '0') AS saved_stamp,
       CAST(c.stamp AS VARCHAR) <> coalesce(s.saved_stamp, '0') AS changed
FROM cur c LEFT JOIN version_state s ON c.table_id = s.table_id
