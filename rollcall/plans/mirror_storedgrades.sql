-- Typed storedgrades rows.
SELECT TRY_CAST(fields['dcid'] AS BIGINT) AS dcid, TRY_CAST(fields['studentid'] AS BIGINT) AS studentid,
       TRY_CAST(fields['termid'] AS BIGINT) AS termid, fields['storecode'] AS storecode,
       fields['course_number'] AS course_number, fields['course_name'] AS course_name, fields['grade'] AS grade,
       TRY_CAST(fields['percent'] AS DOUBLE) AS percent, TRY_CAST(fields['schoolid'] AS BIGINT) AS schoolid,
       TRY_CAST(fields['earnedcrhrs'] AS DOUBLE) AS earnedcrhrs
FROM ({mirror_sis_tables}) WHERE table_name = 'storedgrades'
