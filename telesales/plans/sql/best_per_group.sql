-- The biggest sale call by quantity in each country.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY quantity DESC NULLS LAST, id ASC) AS rank
  FROM sales_calls
)
SELECT id, caller_id, company, city, country, product_sold, quantity, age, call_time, CAST(rank AS BIGINT) AS rank
FROM ranked WHERE rank = 1
