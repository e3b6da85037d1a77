-- Employees of the IT and Marketing departments, exact match.
SELECT id, area, calls_made, calls_successful FROM employee_calls WHERE area IN ('IT', 'Marketing')
