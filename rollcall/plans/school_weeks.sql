-- Week within the school year and school-day count per school and week.
SELECT school_abbrev, week_of_date, min(week_in_sy) AS week_in_sy, CAST(count(DISTINCT date) AS INTEGER) AS days,
       CAST(weekofyear(week_of_date) AS INTEGER) AS week_in_year
FROM ({attend_date_school}) GROUP BY school_abbrev, week_of_date
