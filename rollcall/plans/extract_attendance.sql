-- Staged current-year daily marks.
SELECT schoolid, studentid, att_date AS date, attendance_codeid, yearid FROM attendance_marks
WHERE yearid >= 33 AND att_mode_code = 'ATT_ModeDaily'
