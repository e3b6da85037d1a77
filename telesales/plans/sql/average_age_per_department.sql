-- Truncated mean age of people reached per department, weighted by joined sale-call rows.
SELECT c.area, CAST(trunc(avg(f.age)) AS BIGINT) AS avg_age
FROM employee_calls c JOIN sales_calls f ON c.id = f.caller_id
GROUP BY c.area
