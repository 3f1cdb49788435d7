-- Runs of three or more consecutive absent school days per student record.
WITH days AS (
  SELECT studentid, schoolid, date, max(enrolled) = 1 AND sum(present) = 0 AS absent_day
  FROM ({attend_student}) GROUP BY studentid, schoolid, date
), n AS (
  SELECT *, row_number() OVER (PARTITION BY studentid, schoolid ORDER BY date) AS day_no FROM days
), a AS (
  SELECT *, day_no - row_number() OVER (PARTITION BY studentid, schoolid ORDER BY date) AS run FROM n WHERE absent_day
)
SELECT studentid, schoolid, min(date) AS first_date, max(date) AS last_date, count(*) AS days
FROM a GROUP BY studentid, schoolid, run HAVING count(*) >= 3
