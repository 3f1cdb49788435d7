-- Students below 90 ADA per school and their share of rated students.
SELECT school_abbrev, count(*) AS students, count(ada) AS rated, count(*) FILTER (WHERE ada < 90) AS chronic,
       count(*) FILTER (WHERE ada < 90) / nullif(count(ada), 0) AS chronic_share, min(ada) AS lowest_ada
FROM ({attend_student_ytd}) GROUP BY school_abbrev
