-- Student-days where SIS daily codes and platform daily codes differ, 2023-08-14 to 2024-01-30.
WITH sis AS (
  SELECT st.student_number, m.att_date AS date, CASE WHEN c.att_code = 'true' THEN 'T' ELSE c.att_code END AS code
  FROM attendance_marks m
  JOIN attendance_code c ON m.attendance_codeid = c.id AND m.yearid = c.yearid AND m.schoolid = c.schoolid
  JOIN sis_students st ON m.studentid = st.id
  WHERE m.yearid >= 33 AND c.yearid >= 33 AND m.att_mode_code = 'ATT_ModeDaily'
), plat AS (
  SELECT TRY_CAST(json_extract_string(record, '$.StudentSchoolID') AS BIGINT) AS student_number,
         TRY_CAST(json_extract_string(record, '$.AttendanceDate') AS DATE) AS date,
         json_extract_string(record, '$.Code') AS code
  FROM ({mirror_tenant_endpoints}) WHERE endpoint = 'daily-attendance'
), s AS (
  SELECT student_number, date, list_sort(list(DISTINCT code) FILTER (WHERE code IS NOT NULL)) AS sis_codes FROM sis
  WHERE student_number IS NOT NULL AND date BETWEEN DATE '2023-08-14' AND DATE '2024-01-30' GROUP BY ALL
), p AS (
  SELECT student_number, date, list_sort(list(DISTINCT code) FILTER (WHERE code IS NOT NULL)) AS platform_codes FROM plat
  WHERE student_number IS NOT NULL AND date BETWEEN DATE '2023-08-14' AND DATE '2024-01-30' GROUP BY ALL
), j AS (
  SELECT coalesce(s.student_number, p.student_number) AS student_number, coalesce(s.date, p.date) AS date,
         s.sis_codes, p.platform_codes
  FROM s FULL OUTER JOIN p ON s.student_number = p.student_number AND s.date = p.date
)
SELECT *, CASE WHEN platform_codes IS NULL THEN 'only_sis' WHEN sis_codes IS NULL THEN 'only_platform'
               WHEN sis_codes <> platform_codes THEN 'different' END AS outcome
FROM j WHERE platform_codes IS NULL OR sis_codes IS NULL OR sis_codes <> platform_codes
