-- Employee details sorted by name (code point order, NULLs first), then id.
SELECT id, name, address, sales_amount FROM employee_sales ORDER BY name ASC NULLS FIRST, id ASC
