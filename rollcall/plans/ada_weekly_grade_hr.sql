-- Homeroom-grain daily rows with year, quarter and week running sums.
WITH d AS (
  {attend_date_grade_hr}
), r AS (
  SELECT d.*,
         CAST(sum(present) OVER (PARTITION BY school_abbrev, grade_level, home_room ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS ytd_present,
         CAST(sum(enrolled) OVER (PARTITION BY school_abbrev, grade_level, home_room ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd_enrolled,
         CAST(sum(present) OVER (PARTITION BY school_abbrev, grade_level, home_room, quarter ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cum_quarterly_present,
         CAST(sum(enrolled) OVER (PARTITION BY school_abbrev, grade_level, home_room, quarter ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_quarterly_enrolled,
         CAST(sum(present) OVER (PARTITION BY school_abbrev, grade_level, home_room, week_of_date ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cum_weekly_present,
         CAST(sum(enrolled) OVER (PARTITION BY school_abbrev, grade_level, home_room, week_of_date ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_weekly_enrolled
  FROM d
), a AS (
  SELECT r.*, ytd_present / nullif(ytd_enrolled, 0) * 100 AS ytd_ada FROM r
)
SELECT a.* EXCLUDE (ytd_present, ytd_enrolled, ytd_ada, cum_quarterly_present, cum_quarterly_enrolled,
                             cum_weekly_present, cum_weekly_enrolled),
       ytd_present, ytd_enrolled, ytd_ada,
       cum_quarterly_present, cum_quarterly_enrolled, ytd_ada AS quarterly_ada,
       cum_weekly_present, cum_weekly_enrolled, ytd_ada AS weekly_ada
FROM a
