-- Per product and day: quantity that day and over the seven calendar days ending it.
WITH daily AS (
  SELECT product_sold, CAST(timezone('UTC', call_time) AS DATE) AS day,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS day_quantity
  FROM sales_calls WHERE call_time IS NOT NULL AND product_sold IS NOT NULL
  GROUP BY 1, 2
)
SELECT product_sold, day, day_quantity,
       CAST(sum(day_quantity) OVER (PARTITION BY product_sold ORDER BY day
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS week_quantity
FROM daily
