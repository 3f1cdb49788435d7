-- Data-quality counts over the membership calendar.
SELECT 'repeated_row' AS "check", CAST((SELECT count(*) FROM membership_days) - (SELECT count(*) FROM (SELECT DISTINCT * FROM membership_days)) AS BIGINT) AS row_count
UNION ALL SELECT 'unlisted_school', count(*) FROM membership_days WHERE schoolid NOT IN (SELECT schoolid FROM school_list)
UNION ALL SELECT 'unknown_student', count(*) FROM membership_days WHERE studentid NOT IN (SELECT id FROM sis_students)
UNION ALL SELECT 'zero_membership', count(*) FROM membership_days WHERE studentmembership = 0
UNION ALL SELECT 'future_day', count(*) FROM membership_days WHERE calendardate > DATE '2024-01-30'
UNION ALL SELECT 'prior_year', count(*) FROM membership_days WHERE yearid < 33
UNION ALL SELECT 'two_records_same_day', count(*) FROM (
  SELECT s.student_number, m.calendardate FROM membership_days m JOIN sis_students s ON m.studentid = s.id
  WHERE s.student_number IS NOT NULL
  GROUP BY 1, 2 HAVING count(DISTINCT m.studentid) >= 2)
