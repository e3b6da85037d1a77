-- Employees with more than 75 successful calls.
SELECT id, area, calls_made, calls_successful FROM employee_calls WHERE calls_successful > 75
