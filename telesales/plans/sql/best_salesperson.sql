-- Per country, the caller with the largest amount summed over joined sale-call rows (fan-out kept).
WITH joined AS (
  SELECT f.caller_id, s.name, f.country, TRY_CAST(NULLIF(regexp_extract(sales_amount, '^\s*(-?[0-9]+(\.[0-9]{1,2})?)\s*$', 1), '') AS DECIMAL(18,2)) AS amount
  FROM employee_sales s JOIN sales_calls f ON s.id = f.caller_id
), totals AS (
  SELECT caller_id, name, country, CAST(trunc(sum(amount)) AS BIGINT) AS total_sales_amounty
  FROM joined GROUP BY caller_id, name, country
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_sales_amounty DESC NULLS LAST, caller_id ASC) AS rank
  FROM totals
)
SELECT caller_id, name, country, total_sales_amounty, CAST(rank AS BIGINT) AS rank FROM ranked WHERE rank = 1
