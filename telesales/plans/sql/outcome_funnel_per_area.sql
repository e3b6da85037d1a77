-- Per department: share of attempts reaching someone and share of those ending in a sale.
WITH a AS (SELECT DISTINCT * FROM call_attempts),
c AS (SELECT DISTINCT id, area FROM employee_calls),
t AS (
  SELECT c.area, count(*) AS attempts,
         count(*) FILTER (WHERE outcome IN ('sale', 'no_sale')) AS reached,
         count(*) FILTER (WHERE outcome = 'sale') AS sales
  FROM a JOIN c ON c.id = a.caller_id GROUP BY c.area
)
SELECT area, attempts, reached, sales, reached / CAST(attempts AS DOUBLE) AS reach_rate,
       CASE WHEN reached = 0 THEN NULL ELSE sales / CAST(reached AS DOUBLE) END AS sale_rate
FROM t
