-- Valid employee call counts, one row per id.
SELECT DISTINCT id, area, calls_made, calls_successful FROM employee_calls
WHERE id IS NOT NULL AND area IS NOT NULL AND calls_made IS NOT NULL AND calls_successful IS NOT NULL
  AND calls_successful >= 0 AND calls_successful <= calls_made
