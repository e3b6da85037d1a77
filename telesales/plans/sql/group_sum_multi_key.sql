-- Quantity sold per country and product.
SELECT country, product_sold, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM sales_calls GROUP BY country, product_sold
