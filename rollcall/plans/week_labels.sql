-- Distinct dashboard weeks with their label, numbered in week order.
SELECT week_of_date, week_of_date_short_label, CAST(dense_rank() OVER (ORDER BY week_of_date) AS INTEGER) AS label_order
FROM (SELECT DISTINCT week_of_date, week_of_date_short_label FROM ({attend_date_school}))
