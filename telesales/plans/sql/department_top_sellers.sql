-- A department's top 100 employees by sales amount compared as text.
SELECT c.id, c.area, c.calls_made, c.calls_successful, s.name, s.address, s.sales_amount
FROM employee_calls c JOIN employee_sales s ON c.id = s.id
WHERE c.area IN ('IT')
ORDER BY s.sales_amount DESC NULLS LAST, c.id ASC
LIMIT 100
