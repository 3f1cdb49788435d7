-- Incidents, penalties and penalty days per tenant and student.
SELECT tenant, student_id, count(DISTINCT incident_id) AS incidents,
       CAST(coalesce(sum(len(penalties)), 0) AS BIGINT) AS penalties,
       CAST(coalesce(sum(list_sum(list_transform(penalties, lambda p: coalesce(p.num_days, 0)))), 0) AS BIGINT) AS penalty_days,
       list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)) AS categories
FROM ({tenant_incidents}) WHERE student_id IS NOT NULL GROUP BY tenant, student_id
