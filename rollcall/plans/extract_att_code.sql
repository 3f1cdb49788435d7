-- Staged current-year attendance codes.
SELECT id, yearid, schoolid, att_code, presence_status_cd FROM attendance_code WHERE yearid >= 33
