-- Employees numbered within each department, most calls first.
SELECT id, area, calls_made, calls_successful,
       CAST(row_number() OVER (PARTITION BY area ORDER BY calls_made DESC NULLS LAST, id ASC) AS BIGINT) AS rank
FROM employee_calls
