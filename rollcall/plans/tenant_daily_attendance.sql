-- Typed daily attendance entries of the published slices.
SELECT tenant, slice_date, TRY_CAST(json_extract_string(record, '$.StudentID') AS BIGINT) AS student_id,
       json_extract_string(record, '$.StudentSchoolID') AS student_school_id,
       TRY_CAST(json_extract_string(record, '$.AttendanceDate') AS DATE) AS attendance_date,
       json_extract_string(record, '$.Code') AS code, json_extract_string(record, '$.Status') AS status,
       json_extract_string(record, '$.Comment') AS comment, school_name
FROM ({mirror_tenant_endpoints}) WHERE endpoint = 'daily-attendance'
