-- The town part of each address: everything after the last comma.
SELECT id, address, regexp_extract(address, '[^,]+$', 0) AS town FROM employee_sales
