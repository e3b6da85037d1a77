-- Companies sold to by two or more employees.
SELECT company, count(DISTINCT caller_id) AS callers, count(*) AS sale_calls,
       min(call_time) AS first_call, max(call_time) AS last_call
FROM sales_calls WHERE company IS NOT NULL
GROUP BY company HAVING count(DISTINCT caller_id) >= 2
