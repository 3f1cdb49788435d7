-- Student-days of the current year with two or more distinct daily marks.
SELECT studentid, att_date, count(DISTINCT id) AS marks, list_sort(list(DISTINCT id)) AS mark_ids
FROM attendance_marks WHERE yearid >= 33 AND att_mode_code = 'ATT_ModeDaily'
GROUP BY studentid, att_date HAVING count(DISTINCT id) >= 2
