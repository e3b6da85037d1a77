-- Per country: rows and quantity under report names.
SELECT country, count(*) AS sale_calls, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM sales_calls GROUP BY country
