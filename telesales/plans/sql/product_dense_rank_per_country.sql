-- Products densely ranked by quantity per country, first five ranks.
WITH totals AS (
  SELECT country, product_sold, CAST(sum(quantity) AS BIGINT) AS total_quantity
  FROM sales_calls WHERE country IS NOT NULL AND product_sold IS NOT NULL
  GROUP BY 1, 2 HAVING sum(quantity) IS NOT NULL
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY country ORDER BY total_quantity DESC) AS rank FROM totals
)
SELECT country, product_sold, total_quantity, CAST(rank AS BIGINT) AS rank FROM ranked WHERE rank <= 5
