-- Current-year daily marks failing a check, with the first check failed.
WITH m AS (
  SELECT DISTINCT * FROM attendance_marks WHERE yearid >= 33 AND att_mode_code = 'ATT_ModeDaily'
), r AS (
  SELECT m.id, m.studentid, m.schoolid, m.att_date,
    CASE WHEN m.attendance_codeid IS NULL THEN 'no_code'
         WHEN NOT EXISTS (SELECT 1 FROM attendance_code c WHERE c.id = m.attendance_codeid AND c.yearid = m.yearid AND c.schoolid = m.schoolid) THEN 'code_mismatch'
         WHEN m.att_date > DATE '2024-01-30' THEN 'future'
         WHEN NOT EXISTS (SELECT 1 FROM membership_days d WHERE d.studentid = m.studentid AND d.schoolid = m.schoolid AND d.calendardate = m.att_date) THEN 'no_membership'
    END AS reason
  FROM m
)
SELECT * FROM r WHERE reason IS NOT NULL
