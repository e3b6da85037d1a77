-- The three employees with the most calls per department.
WITH ranked AS (
  SELECT id, area, calls_made, calls_successful,
         row_number() OVER (PARTITION BY area ORDER BY calls_made DESC NULLS LAST, id ASC) AS rank
  FROM employee_calls
)
SELECT id, area, calls_made, calls_successful, CAST(rank AS BIGINT) AS rank FROM ranked WHERE rank <= 3
