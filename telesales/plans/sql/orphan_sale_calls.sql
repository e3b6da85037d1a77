-- Sale calls of callers unknown to both employee tables, per caller.
SELECT caller_id, count(*) AS sale_calls, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM sales_calls
WHERE caller_id NOT IN (SELECT id FROM employee_calls UNION SELECT id FROM employee_sales)
GROUP BY caller_id
