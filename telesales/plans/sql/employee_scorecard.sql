-- One row per employee id with call counts, amount and sale-call activity.
WITH c AS (SELECT DISTINCT * FROM employee_calls),
s AS (SELECT DISTINCT id, name, sales_amount FROM employee_sales),
a AS (
  SELECT caller_id, count(*) AS sale_calls, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         count(DISTINCT company) AS companies
  FROM sales_calls GROUP BY caller_id
)
SELECT coalesce(c.id, s.id) AS id, c.area, s.name, c.calls_made, c.calls_successful,
       TRY_CAST(NULLIF(regexp_extract(s.sales_amount, '^\s*(-?[0-9]+(\.[0-9]{1,2})?)\s*$', 1), '') AS DECIMAL(18,2)) AS amount,
       coalesce(a.sale_calls, 0) AS sale_calls, a.total_quantity, coalesce(a.companies, 0) AS companies
FROM c FULL OUTER JOIN s ON c.id = s.id
LEFT JOIN a ON a.caller_id = coalesce(c.id, s.id)
