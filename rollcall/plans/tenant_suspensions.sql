-- Typed suspensions of the latest snapshots with their penalties in landed order.
SELECT tenant, TRY_CAST(json_extract_string(record, '$.SuspensionID') AS BIGINT) AS suspension_id,
       TRY_CAST(json_extract_string(record, '$.IncidentID') AS BIGINT) AS incident_id,
       json_extract_string(record, '$.StudentSchoolID') AS student_school_id,
       list_transform(json_extract(record, '$.Penalties[*]'), lambda p: {
         'penalty_name': json_extract_string(p, '$.PenaltyName'),
         'num_days': TRY_CAST(json_extract_string(p, '$.NumDays') AS INTEGER),
         'start_date': TRY_CAST(json_extract_string(p, '$.StartDate') AS DATE)}) AS penalties,
       school_name
FROM ({mirror_tenant_endpoints}) WHERE endpoint = 'suspensions'
