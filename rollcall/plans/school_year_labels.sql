-- School-year labels and ids of every membership date; a year starts on 1 July.
SELECT date, first_year, first_year + 1 AS second_year,
       printf('%d-%d', first_year, first_year + 1) AS sy_long,
       printf('%02d-%02d', first_year % 100, (first_year + 1) % 100) AS sy_short,
       (first_year - 1990) * 100 AS termid, CAST(trunc((first_year - 1990) * 100 / 100) AS INTEGER) AS yearid
FROM (SELECT DISTINCT calendardate AS date,
             CAST(year(calendardate) - CASE WHEN month(calendardate) < 7 THEN 1 ELSE 0 END AS INTEGER) AS first_year
      FROM membership_days)
