-- Student numbers with two or more active records.
SELECT student_number, count(*) AS records, list(id ORDER BY id) AS ids, list(schoolid ORDER BY id) AS schoolids
FROM sis_students WHERE enroll_status = 0 GROUP BY student_number HAVING count(*) >= 2
