-- Quantity per department and month with growth against the calendar month before.
WITH c AS (SELECT DISTINCT id, area FROM employee_calls),
m AS (
  SELECT c.area, CAST(date_trunc('month', timezone('UTC', f.call_time)) AS DATE) AS month,
         CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS quantity
  FROM sales_calls f JOIN c ON c.id = f.caller_id
  WHERE f.call_time IS NOT NULL
  GROUP BY 1, 2
)
SELECT m.area, m.month, m.quantity,
       CASE WHEN p.quantity IS NULL OR p.quantity = 0 THEN NULL
            ELSE (m.quantity - p.quantity) / CAST(p.quantity AS DOUBLE) END AS growth
FROM m LEFT JOIN m p ON p.area IS NOT DISTINCT FROM m.area AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
