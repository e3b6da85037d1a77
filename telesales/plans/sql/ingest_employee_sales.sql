-- Valid employee details with the amount as money, one row per id.
SELECT DISTINCT id, name, address, TRY_CAST(NULLIF(regexp_extract(sales_amount, '^\s*(-?[0-9]+(\.[0-9]{1,2})?)\s*$', 1), '') AS DECIMAL(18,2)) AS sales_amount FROM employee_sales
WHERE id IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(sales_amount, '^\s*(-?[0-9]+(\.[0-9]{1,2})?)\s*$', 1), '') AS DECIMAL(18,2)) IS NOT NULL
