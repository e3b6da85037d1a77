-- Data lines written per report folder: the row count of each of the eight reports.
SELECT 'it_data' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT c.id, c.area, c.calls_made, c.calls_successful, s.name, s.address, s.sales_amount
FROM employee_calls c JOIN employee_sales s ON c.id = s.id
WHERE c.area IN ('IT')
ORDER BY s.sales_amount DESC NULLS LAST, c.id ASC
LIMIT 100
) AS department_top_sellers
UNION ALL
SELECT 'marketing_address_info' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT c.id, c.area, s.name, s.address, regexp_extract(s.address, '\d{4}\s?[A-Z]{2}', 0) AS postcode
FROM employee_calls c JOIN employee_sales s ON c.id = s.id
WHERE c.area IN ('Marketing')
) AS department_addresses
UNION ALL
SELECT 'department_breakdown' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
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
) AS department_breakdown
UNION ALL
SELECT 'top_3' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
WITH joined AS (
  SELECT c.area, s.name, c.calls_made, c.calls_successful, TRY_CAST(NULLIF(regexp_extract(sales_amount, '^\s*(-?[0-9]+(\.[0-9]{1,2})?)\s*$', 1), '') AS DECIMAL(18,2)) AS amount
  FROM employee_calls c JOIN employee_sales s ON c.id = s.id
), totals AS (
  SELECT area, name, sum(amount) AS amount, CAST(sum(calls_made) AS BIGINT) AS made,
         CAST(sum(calls_successful) AS BIGINT) AS ok
  FROM joined GROUP BY area, name
), shaped AS (
  SELECT area, name,
         CASE WHEN amount IS NULL THEN NULL ELSE format('{:,}', CAST(round_even(amount, 0) AS BIGINT)) END AS total_sales_amount,
         made AS total_calls_made, ok AS total_calls_successful,
         CAST(trunc(CAST(ok AS DOUBLE) / nullif(CAST(made AS DOUBLE), 0) * 100) AS BIGINT) AS success_calls_perc
  FROM totals WHERE ok > 75
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY total_sales_amount DESC NULLS LAST, name ASC NULLS FIRST) AS rank
  FROM shaped
)
SELECT area, name, total_sales_amount, total_calls_made, total_calls_successful, success_calls_perc,
       CAST(rank AS BIGINT) AS rank
FROM ranked WHERE rank <= 3
) AS top_performers
UNION ALL
SELECT 'top_3_most_sold_per_department_netherlands' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
WITH totals AS (
  SELECT c.area, f.product_sold, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
  FROM employee_calls c JOIN sales_calls f ON c.id = f.caller_id
  WHERE f.country IN ('Netherlands')
  GROUP BY c.area, f.product_sold
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY total_quantity DESC NULLS LAST, product_sold ASC NULLS FIRST) AS rank
  FROM totals
)
SELECT area, product_sold, total_quantity, CAST(rank AS BIGINT) AS rank FROM ranked WHERE rank <= 3
) AS top_products_per_department
UNION ALL
SELECT 'best_salesperson' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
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
) AS best_salesperson
UNION ALL
SELECT 'extra_insight_one' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
WITH totals AS (
  SELECT country, product_sold, CAST(sum(quantity) AS BIGINT) AS total_quantity
  FROM sales_calls GROUP BY country, product_sold
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_quantity DESC NULLS LAST, product_sold ASC NULLS FIRST) AS rank
  FROM totals
)
SELECT country, product_sold, total_quantity, CAST(rank AS BIGINT) AS rank FROM ranked WHERE rank = 1
) AS top_product_per_country
UNION ALL
SELECT 'extra_insight_two' AS report, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT c.area, CAST(trunc(avg(f.age)) AS BIGINT) AS avg_age
FROM employee_calls c JOIN sales_calls f ON c.id = f.caller_id
GROUP BY c.area
) AS average_age_per_department
