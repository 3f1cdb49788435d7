-- Fields of each mirrored SIS table with the narrowest type that all their values fit.
WITH rows AS ({mirror_sis_tables}),
total AS (SELECT instance, table_name, count(*) AS n FROM rows GROUP BY ALL),
v AS (SELECT instance, table_name, unnest(map_entries(fields)) AS e FROM rows),
f AS (
  SELECT instance, table_name, e.key AS field, e.value AS value,
         regexp_full_match(e.value, '-?(0|[1-9][0-9]*)(\.[0-9]+)?') AND TRY_CAST(split_part(e.value, '.', 1) AS BIGINT) IS NOT NULL AS number
  FROM v WHERE e.value IS NOT NULL
)
SELECT instance, table_name, field,
       CASE WHEN bool_and(number AND NOT contains(value, '.')) THEN 'BIGINT' WHEN bool_and(number) THEN 'DOUBLE'
            WHEN bool_and(regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(value AS DATE) IS NOT NULL) THEN 'DATE'
            ELSE 'STRING' END AS type,
       count(*) AS filled, any_value(n) - count(*) AS missing
FROM f JOIN total USING (instance, table_name)
GROUP BY instance, table_name, field
