WITH companies AS (
  SELECT lower(trim(company)) AS company, max(call_time) AS last_bought_at, count(*) AS purchases, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM (SELECT DISTINCT id, company, call_time, quantity FROM sales_calls)
  WHERE company IS NOT NULL AND call_time IS NOT NULL AND quantity > 0 GROUP BY 1
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_bought_at) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY quantity) - 1) // count(*) OVER () AS volume_score
FROM companies
