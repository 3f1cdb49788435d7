-- Typed staff users of the latest users snapshots.
SELECT tenant, CAST(json_extract_string(record, '$.DLUserID') AS BIGINT) AS dl_user_id,
       json_extract_string(record, '$.FirstName') AS first_name, json_extract_string(record, '$.LastName') AS last_name,
       json_extract_string(record, '$.Title') AS title, json_extract_string(record, '$.Active') = 'Y' AS active, school_name
FROM ({mirror_tenant_endpoints}) WHERE endpoint = 'users'
