-- Employee ids present in exactly one of the two employee tables.
WITH c AS (SELECT DISTINCT id FROM employee_calls), s AS (SELECT DISTINCT id FROM employee_sales)
SELECT id, 'employee_calls' AS present_in FROM c WHERE id NOT IN (SELECT id FROM s)
UNION ALL
SELECT id, 'employee_sales' AS present_in FROM s WHERE id NOT IN (SELECT id FROM c)
