-- Daily homeroom totals with rates, threshold flags, week columns and the covering quarter.
WITH fact AS (
  {attend_student}
), d AS (
  SELECT date, school_abbrev, grade_level, home_room, CAST(sum(enrolled) AS BIGINT) AS enrolled,
         CAST(sum(present) AS DOUBLE) AS present, CAST(sum(absent) AS DOUBLE) AS absent
  FROM fact WHERE school_abbrev IS NOT NULL AND grade_level IS NOT NULL AND home_room IS NOT NULL GROUP BY date, school_abbrev, grade_level, home_room
), q AS (
  SELECT DISTINCT abbreviation, yearid, name, firstday, lastday
  FROM school_terms WHERE yearid >= 33 AND contains(abbreviation, 'Q')
), dq AS (
  SELECT d.date, arg_min(q.abbreviation, (q.firstday, q.lastday, q.abbreviation)) AS quarter
  FROM (SELECT DISTINCT date FROM d) d JOIN q ON q.firstday <= d.date AND d.date <= q.lastday
  GROUP BY d.date
), r AS (
  SELECT d.*, absent / nullif(enrolled, 0) AS pct_absent, present / nullif(enrolled, 0) AS pct_present,
         CAST(date_trunc('week', d.date) AS DATE) AS week_of_date
  FROM d
)
SELECT r.date, r.school_abbrev, r.grade_level, r.home_room, enrolled, present, absent, pct_absent, pct_present,
       coalesce(pct_present >= 0.95, false) AS pct_present_gte95,
       coalesce(pct_present >= 0.96, false) AS pct_present_gte96,
       coalesce(pct_present >= 0.97, false) AS pct_present_gte97,
       coalesce(pct_present >= 0.98, false) AS pct_present_gte98,
       CAST(weekofyear(r.date) AS INTEGER) AS week_in_year, week_of_date,
       CAST(datediff('day', min(week_of_date) OVER (PARTITION BY school_abbrev), week_of_date) / 7 + 1 AS INTEGER) AS week_in_sy,
       strftime(week_of_date, '%b %d') AS week_of_date_short_label,
       dq.quarter
FROM r LEFT JOIN dq ON r.date = dq.date
