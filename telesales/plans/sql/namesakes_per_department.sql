-- Names held by two or more employee ids within one department.
WITH people AS (
  SELECT DISTINCT c.id, c.area, s.name FROM employee_calls c JOIN employee_sales s ON c.id = s.id
  WHERE c.area IS NOT NULL AND s.name IS NOT NULL
)
SELECT area, name, count(*) AS employees, list(id ORDER BY id) AS ids
FROM people GROUP BY area, name HAVING count(*) >= 2
