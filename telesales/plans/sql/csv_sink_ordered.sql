-- The 100 employees with most calls, numbered in file order, as text.
WITH top AS (
  SELECT * FROM employee_calls ORDER BY calls_made DESC NULLS LAST, id ASC LIMIT 100
)
SELECT CAST(row_number() OVER (ORDER BY calls_made DESC NULLS LAST, id ASC) AS BIGINT) AS line_no,
       CAST(id AS VARCHAR) AS id, area, CAST(calls_made AS VARCHAR) AS calls_made,
       CAST(calls_successful AS VARCHAR) AS calls_successful
FROM top
