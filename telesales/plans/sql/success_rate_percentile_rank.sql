-- Each employee's success rate and percent rank within the department.
WITH c AS (
  SELECT DISTINCT id, area, calls_made, calls_successful FROM employee_calls
  WHERE area IS NOT NULL AND calls_made > 0 AND calls_successful IS NOT NULL
), r AS (
  SELECT id, area, calls_successful / CAST(calls_made AS DOUBLE) AS rate FROM c
)
SELECT id, area, rate, percent_rank() OVER (PARTITION BY area ORDER BY rate) AS pct_rank FROM r
