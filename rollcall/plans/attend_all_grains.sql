-- Daily totals at the school, grade and homeroom grains, each from the fact itself.
WITH fact AS ({attend_student})
SELECT 'school' AS grain, date, school_abbrev, CAST(NULL AS INTEGER) AS grade_level, CAST(NULL AS VARCHAR) AS home_room,
       CAST(sum(enrolled) AS BIGINT) AS enrolled, CAST(sum(present) AS DOUBLE) AS present, CAST(sum(absent) AS DOUBLE) AS absent
FROM fact WHERE school_abbrev IS NOT NULL GROUP BY date, school_abbrev
UNION ALL
SELECT 'grade', date, school_abbrev, grade_level, NULL, CAST(sum(enrolled) AS BIGINT), sum(present), sum(absent)
FROM fact WHERE school_abbrev IS NOT NULL AND grade_level IS NOT NULL GROUP BY date, school_abbrev, grade_level
UNION ALL
SELECT 'homeroom', date, school_abbrev, grade_level, home_room, CAST(sum(enrolled) AS BIGINT), sum(present), sum(absent)
FROM fact WHERE school_abbrev IS NOT NULL AND grade_level IS NOT NULL AND home_room IS NOT NULL
GROUP BY date, school_abbrev, grade_level, home_room
