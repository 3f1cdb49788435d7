-- Quarter of each enrolled day up to the as-of day, from all schools' quarter terms.
WITH days AS (
  SELECT DISTINCT calendardate AS date FROM membership_days WHERE yearid >= 33 AND calendardate <= DATE '2024-01-30'
), q AS (
  SELECT DISTINCT abbreviation, yearid, name, firstday, lastday FROM school_terms
  WHERE yearid >= 33 AND contains(abbreviation, 'Q')
)
SELECT d.date, arg_min(q.abbreviation, (q.firstday, q.lastday, q.abbreviation)) AS quarter
FROM days d LEFT JOIN q ON q.firstday <= d.date AND d.date <= q.lastday
GROUP BY d.date
