-- Per department: formatted sales total, call totals, truncated success percentage.
WITH joined AS (
  SELECT c.area, c.calls_made, c.calls_successful, TRY_CAST(NULLIF(regexp_extract(sales_amount, '^\s*(-?[0-9]+(\.[0-9]{1,2})?)\s*$', 1), '') AS DECIMAL(18,2)) AS amount
  FROM employee_calls c JOIN employee_sales s ON c.id = s.id
), totals AS (
  SELECT area, sum(amount) AS amount, CAST(sum(calls_made) AS BIGINT) AS made,
         CAST(sum(calls_successful) AS BIGINT) AS ok
  FROM joined GROUP BY area
)
SELECT area,
       CASE WHEN amount IS NULL THEN NULL ELSE format('{:,}', CAST(round_even(amount, 0) AS BIGINT)) END AS total_sales_amount,
       made AS total_calls_made, ok AS total_calls_successful,
       CAST(trunc(CAST(ok AS DOUBLE) / nullif(CAST(made AS DOUBLE), 0) * 100) AS BIGINT) AS success_calls_perc
FROM totals
