-- Rows and distinct students per school, week and exact daily code.
SELECT school_abbrev, CAST(date_trunc('week', date) AS DATE) AS week_of_date, att_code,
       count(*) AS rows, count(DISTINCT studentid) AS students
FROM ({attend_student}) GROUP BY ALL
