-- Employees with call counts who are caller of no sale call.
SELECT DISTINCT id, area, calls_made, calls_successful FROM employee_calls c
WHERE NOT EXISTS (SELECT 1 FROM sales_calls f WHERE f.caller_id = c.id)
