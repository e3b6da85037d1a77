-- The ten companies with most sale calls per country.
WITH totals AS (
  SELECT country, company, count(*) AS sale_calls, CAST(sum(quantity) AS BIGINT) AS total_quantity
  FROM sales_calls WHERE country IS NOT NULL AND company IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY sale_calls DESC, company ASC) AS rank FROM totals
)
SELECT country, company, sale_calls, total_quantity, CAST(rank AS BIGINT) AS rank FROM ranked WHERE rank <= 10
