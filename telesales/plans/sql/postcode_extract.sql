-- The first Dutch postcode in each address.
SELECT id, address, regexp_extract(address, '\d{4}\s?[A-Z]{2}', 0) AS postcode FROM employee_sales
