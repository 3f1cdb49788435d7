-- Latest version of every mark id by transaction time.
SELECT * FROM attendance_marks
QUALIFY row_number() OVER (PARTITION BY id ORDER BY transaction_date DESC) = 1
