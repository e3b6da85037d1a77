-- Truncated success percentage per employee.
SELECT id, calls_made, calls_successful,
       CAST(trunc(CAST(calls_successful AS DOUBLE) / nullif(CAST(calls_made AS DOUBLE), 0) * 100) AS BIGINT) AS success_perc
FROM employee_calls
