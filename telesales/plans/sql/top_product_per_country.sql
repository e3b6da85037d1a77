-- The most sold product by total quantity in each country.
WITH totals AS (
  SELECT country, product_sold, CAST(sum(quantity) AS BIGINT) AS total_quantity
  FROM sales_calls GROUP BY country, product_sold
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_quantity DESC NULLS LAST, product_sold ASC NULLS FIRST) AS rank
  FROM totals
)
SELECT country, product_sold, total_quantity, CAST(rank AS BIGINT) AS rank FROM ranked WHERE rank = 1
