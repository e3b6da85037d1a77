-- Quantity per product with one column per canonical country.
SELECT product_sold,
       CAST(coalesce(sum(quantity) FILTER (WHERE country = 'Netherlands'), 0) AS BIGINT) AS netherlands,
       CAST(coalesce(sum(quantity) FILTER (WHERE country = 'Belgium'), 0) AS BIGINT) AS belgium,
       CAST(coalesce(sum(quantity) FILTER (WHERE country = 'Germany'), 0) AS BIGINT) AS germany,
       CAST(coalesce(sum(quantity) FILTER (WHERE country = 'Luxembourg'), 0) AS BIGINT) AS luxembourg,
       CAST(coalesce(sum(quantity) FILTER (WHERE country = 'France'), 0) AS BIGINT) AS france
FROM sales_calls
WHERE country IN ('Netherlands', 'Belgium', 'Germany', 'Luxembourg', 'France')
GROUP BY product_sold
