-- Typed behaviour rows of the published behaviour slices, tombstones included.
SELECT tenant, slice_date, TRY_CAST(json_extract_string(record, '$.DLSAID') AS BIGINT) AS dlsaid,
       TRY_CAST(json_extract_string(record, '$.StudentID') AS BIGINT) AS student_id,
       json_extract_string(record, '$.StudentSchoolID') AS student_school_id,
       TRY_CAST(json_extract_string(record, '$.BehaviorDate') AS DATE) AS behavior_date,
       json_extract_string(record, '$.Behavior') AS behavior, json_extract_string(record, '$.BehaviorCategory') AS category,
       TRY_CAST(json_extract_string(record, '$.PointValue') AS INTEGER) AS point_value,
       json_extract_string(record, '$.Staff') AS staff, json_extract_string(record, '$.Roster') AS roster,
       json_extract_string(record, '$.Notes') AS notes,
       TRY_CAST(json_extract_string(record, '$.DeletedDate') AS DATE) AS deleted_date, is_deleted, school_name
FROM ({mirror_tenant_endpoints}) WHERE endpoint = 'behavior'
