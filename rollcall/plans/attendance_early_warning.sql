-- ADA of active students before and in the last four weeks, ranked over the network by how much it fell.
WITH fact AS ({attend_student}),
a AS (
  SELECT student_number,
         sum(present) FILTER (date < DATE '2024-01-03') / nullif(sum(enrolled) FILTER (date < DATE '2024-01-03'), 0) * 100 AS ada_before,
         sum(present) FILTER (date >= DATE '2024-01-03') / nullif(sum(enrolled) FILTER (date >= DATE '2024-01-03'), 0) * 100 AS ada_recent
  FROM fact WHERE student_number IN (SELECT student_number FROM sis_students WHERE enroll_status = 0)
  GROUP BY student_number
), c AS (SELECT *, round(ada_recent - ada_before, 6) AS change FROM a)
SELECT *, CAST(CASE WHEN change IS NOT NULL THEN dense_rank() OVER (PARTITION BY change IS NULL ORDER BY change) END AS INTEGER) AS change_rank
FROM c
