-- Marketing employees' addresses with the Dutch postcode pulled out.
SELECT c.id, c.area, s.name, s.address, regexp_extract(s.address, '\d{4}\s?[A-Z]{2}', 0) AS postcode
FROM employee_calls c JOIN employee_sales s ON c.id = s.id
WHERE c.area IN ('Marketing')
