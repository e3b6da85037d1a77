-- Per country, the caller with the largest own amount, counted once per employee.
WITH employees AS (
  SELECT DISTINCT id, name, TRY_CAST(NULLIF(regexp_extract(sales_amount, '^\s*(-?[0-9]+(\.[0-9]{1,2})?)\s*$', 1), '') AS DECIMAL(18,2)) AS amount FROM employee_sales
), active AS (
  SELECT DISTINCT caller_id, country FROM sales_calls
), totals AS (
  SELECT a.caller_id, e.name, a.country, CAST(trunc(e.amount) AS BIGINT) AS total_sales_amount
  FROM active a JOIN employees e ON e.id = a.caller_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country
           ORDER BY total_sales_amount DESC NULLS LAST, caller_id ASC, name ASC NULLS FIRST) AS rank
  FROM totals
)
SELECT caller_id, name, country, total_sales_amount, CAST(rank AS BIGINT) AS rank FROM ranked WHERE rank = 1
