-- Staged current-year membership calendar.
SELECT studentid, schoolid, calendardate AS date, studentmembership AS enrolled, grade_level,
       att_calccntpresentabsent AS attendance
FROM membership_days WHERE yearid >= 33
