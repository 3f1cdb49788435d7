-- Totals and ADA per school and quarter from the daily school rows.
SELECT school_abbrev, quarter, count(date) AS days, CAST(sum(enrolled) AS BIGINT) AS enrolled,
       CAST(sum(present) AS DOUBLE) AS present, CAST(sum(absent) AS DOUBLE) AS absent,
       sum(present) / nullif(sum(enrolled), 0) * 100 AS ada, min(date) AS first_date, max(date) AS last_date
FROM ({attend_date_school}) GROUP BY school_abbrev, quarter
