-- Sale calls once per id, with caller, country, product and quantity present.
SELECT DISTINCT * FROM sales_calls
WHERE caller_id IS NOT NULL AND country IS NOT NULL AND product_sold IS NOT NULL AND quantity IS NOT NULL
