-- Typed cc rows of both slices.
SELECT TRY_CAST(fields['dcid'] AS BIGINT) AS dcid, TRY_CAST(fields['id'] AS BIGINT) AS id,
       TRY_CAST(fields['studentid'] AS BIGINT) AS studentid, TRY_CAST(fields['sectionid'] AS BIGINT) AS sectionid,
       TRY_CAST(fields['schoolid'] AS BIGINT) AS schoolid, TRY_CAST(fields['termid'] AS BIGINT) AS termid,
       fields['course_number'] AS course_number, fields['section_number'] AS section_number,
       TRY_CAST(fields['dateenrolled'] AS DATE) AS dateenrolled, TRY_CAST(fields['dateleft'] AS DATE) AS dateleft,
       fields['expression'] AS expression, TRY_CAST(fields['teacherid'] AS BIGINT) AS teacherid,
       TRY_CAST(fields['termid'] AS BIGINT) < 0 AS dropped, query_expression
FROM ({mirror_sis_tables}) WHERE table_name = 'cc'
