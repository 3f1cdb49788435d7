-- School-grain running rows kept on the last school day of each week.
SELECT * EXCLUDE (last_day) FROM (
  SELECT w.*, max(date) OVER (PARTITION BY school_abbrev, week_of_date) AS last_day
  FROM ({ada_weekly_school}) w
) WHERE date = last_day
