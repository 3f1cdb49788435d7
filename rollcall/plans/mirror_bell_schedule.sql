-- Typed bell schedule of the whole-table slice.
SELECT instance, TRY_CAST(fields['dcid'] AS BIGINT) AS dcid, TRY_CAST(fields['id'] AS BIGINT) AS id,
       TRY_CAST(fields['schoolid'] AS BIGINT) AS schoolid, TRY_CAST(fields['year_id'] AS INTEGER) AS year_id,
       TRY_CAST(fields['attendance_conversion_id'] AS BIGINT) AS attendance_conversion_id, fields['name'] AS name
FROM ({mirror_sis_tables}) WHERE table_name = 'bell_schedule' AND query_expression IS NULL
