-- Employee call counts as text, as written to and read back from one CSV file.
SELECT CAST(id AS VARCHAR) AS id, area, CAST(calls_made AS VARCHAR) AS calls_made,
       CAST(calls_successful AS VARCHAR) AS calls_successful
FROM employee_calls
