-- Sale calls and quantity per UTC call day and country.
SELECT CAST(timezone('UTC', call_time) AS DATE) AS day, country, count(*) AS sale_calls,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM sales_calls WHERE call_time IS NOT NULL
GROUP BY 1, 2
