-- Year-to-date ADA per active student, school and grade, dense-ranked so rank 1 is the lowest ADA.
WITH fact AS ({attend_student}),
active AS (SELECT DISTINCT student_number FROM sis_students WHERE enroll_status = 0),
t AS (
  SELECT student_number, lastfirst, grade_level, school_abbrev,
         CAST(sum(enrolled) AS BIGINT) AS enrolled, CAST(sum(present) AS DOUBLE) AS present,
         CAST(sum(absent) AS DOUBLE) AS absent
  FROM fact
  WHERE student_number IN (SELECT student_number FROM active)
    AND student_number IS NOT NULL AND lastfirst IS NOT NULL AND grade_level IS NOT NULL AND school_abbrev IS NOT NULL
  GROUP BY ALL
), a AS (SELECT t.*, present / nullif(enrolled, 0) * 100 AS ada FROM t)
SELECT a.*, CAST(CASE WHEN ada IS NULL THEN NULL
  ELSE dense_rank() OVER (PARTITION BY school_abbrev, grade_level, ada IS NULL ORDER BY ada) END AS INTEGER) AS ada_rank
FROM a
ORDER BY school_abbrev, grade_level, ada_rank NULLS LAST, student_number
