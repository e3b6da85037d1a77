-- Sale calls, quantity and callers per department and customer country.
WITH c AS (SELECT DISTINCT id, area FROM employee_calls)
SELECT c.area, f.country, count(*) AS sale_calls, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.caller_id) AS callers
FROM c JOIN sales_calls f ON c.id = f.caller_id
GROUP BY c.area, f.country
