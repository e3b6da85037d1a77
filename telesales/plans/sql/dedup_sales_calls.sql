-- One row per sale call id.
SELECT DISTINCT * FROM sales_calls
