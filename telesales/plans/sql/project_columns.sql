-- Employee names and addresses only.
SELECT name, address FROM employee_sales
