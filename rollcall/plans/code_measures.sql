-- Measures implied by every attendance code row, all years.
SELECT id, yearid, schoolid, att_code, code,
       CAST(CASE WHEN code = 'D' THEN 0 ELSE 1 END AS INTEGER) AS enrolled, present,
       (1.0 - present) * CASE WHEN code = 'D' THEN 0 ELSE 1 END AS absent
FROM (
  SELECT *, CAST(CASE WHEN code IN ('', 'T', 'E', 'I', 'L') THEN 1.0 WHEN code = 'H' THEN 0.5 ELSE 0.0 END AS DOUBLE) AS present
  FROM (SELECT id, yearid, schoolid, att_code, CASE WHEN att_code = 'true' THEN 'T' ELSE att_code END AS code FROM attendance_code)
)
