-- Top 3 products by quantity per department over sale calls to the Netherlands.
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
