-- Student-day fact: membership spine up to the as-of day, left-joined to coded daily marks.
WITH spine AS (
  SELECT studentid, schoolid, calendardate AS date, grade_level
  FROM membership_days WHERE yearid >= 33 AND calendardate <= DATE '2024-01-30'
), marks AS (
  SELECT a.studentid, a.att_date AS date,
         CASE WHEN c.att_code = 'true' THEN 'T' ELSE c.att_code END AS att_code
  FROM attendance_marks a
  JOIN attendance_code c
    ON a.attendance_codeid = c.id AND a.yearid = c.yearid AND a.schoolid = c.schoolid
  WHERE a.yearid >= 33 AND a.att_mode_code = 'ATT_ModeDaily' AND c.yearid >= 33
), f AS (
  SELECT s.studentid, st.student_number, st.lastfirst, s.grade_level, s.schoolid,
         sc.school_name, sc.school_abbrev, st.home_room, s.date, m.att_code,
         CAST(CASE WHEN m.att_code = 'D' THEN 0 ELSE 1 END AS INTEGER) AS enrolled,
         CAST(CASE WHEN m.att_code IS NULL OR m.att_code IN ('', 'T', 'E', 'I', 'L') THEN 1.0
                   WHEN m.att_code = 'H' THEN 0.5 ELSE 0.0 END AS DOUBLE) AS present
  FROM spine s
  LEFT JOIN marks m ON s.studentid = m.studentid AND s.date = m.date
  LEFT JOIN sis_students st ON s.studentid = st.id
  JOIN school_list sc ON s.schoolid = sc.schoolid
)
SELECT studentid, student_number, lastfirst, grade_level, schoolid, school_name, school_abbrev,
       home_room, date, att_code, enrolled, present, (1.0 - present) * enrolled AS absent
FROM f
