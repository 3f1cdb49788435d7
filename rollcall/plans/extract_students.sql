-- Staged student columns.
SELECT id, student_number, lastfirst, home_room, enroll_status FROM sis_students
