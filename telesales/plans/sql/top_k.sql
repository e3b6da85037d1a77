-- The 100 sale calls with the largest quantity.
SELECT id, caller_id, company, city, country, product_sold, quantity, age, call_time
FROM sales_calls ORDER BY quantity DESC NULLS LAST, id ASC LIMIT 100
