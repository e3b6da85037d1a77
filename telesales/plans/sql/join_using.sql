-- The two employee tables joined on id: key once, then left, then right columns.
SELECT c.id, c.area, c.calls_made, c.calls_successful, s.name, s.address, s.sales_amount
FROM employee_calls c JOIN employee_sales s ON c.id = s.id
