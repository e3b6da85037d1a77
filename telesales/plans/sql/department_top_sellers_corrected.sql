-- A department's top 100 employees by the numeric sales amount.
SELECT c.id, c.area, c.calls_made, c.calls_successful, s.name, s.address, s.sales_amount
FROM employee_calls c JOIN employee_sales s ON c.id = s.id
WHERE c.area IN ('IT')
ORDER BY TRY_CAST(NULLIF(regexp_extract(sales_amount, '^\s*(-?[0-9]+(\.[0-9]{1,2})?)\s*$', 1), '') AS DECIMAL(18,2)) DESC NULLS LAST, c.id ASC
LIMIT 100
