-- Daily school ADA over all school years, running sums restarting each school year.
WITH spine AS (
  SELECT studentid, schoolid, calendardate AS date, grade_level
  FROM membership_days WHERE calendardate <= DATE '2024-01-30'
), marks AS (
  SELECT a.studentid, a.att_date AS date, CASE WHEN c.att_code = 'true' THEN 'T' ELSE c.att_code END AS att_code
  FROM attendance_marks a JOIN attendance_code c
    ON a.attendance_codeid = c.id AND a.yearid = c.yearid AND a.schoolid = c.schoolid
  WHERE a.att_mode_code = 'ATT_ModeDaily'
), f AS (
  SELECT sc.school_abbrev, s.date,
         CASE WHEN m.att_code = 'D' THEN 0 ELSE 1 END AS enrolled,
         CASE WHEN m.att_code IS NULL OR m.att_code IN ('', 'T', 'E', 'I', 'L') THEN 1.0
              WHEN m.att_code = 'H' THEN 0.5 ELSE 0.0 END AS present
  FROM spine s LEFT JOIN marks m ON s.studentid = m.studentid AND s.date = m.date
  JOIN school_list sc ON s.schoolid = sc.schoolid
), d AS (
  SELECT printf('%d-%d', year(date) - CASE WHEN month(date) < 7 THEN 1 ELSE 0 END,
                year(date) - CASE WHEN month(date) < 7 THEN 1 ELSE 0 END + 1) AS school_year,
         date, school_abbrev, CAST(sum(enrolled) AS BIGINT) AS enrolled, CAST(sum(present) AS DOUBLE) AS present,
         CAST(sum((1.0 - present) * enrolled) AS DOUBLE) AS absent
  FROM f GROUP BY ALL
), r AS (
  SELECT d.*,
    CAST(sum(present) OVER (PARTITION BY school_year, school_abbrev ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS ytd_present,
    CAST(sum(enrolled) OVER (PARTITION BY school_year, school_abbrev ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd_enrolled
  FROM d
)
SELECT r.*, ytd_present / nullif(ytd_enrolled, 0) * 100 AS ytd_ada FROM r
