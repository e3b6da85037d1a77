-- Total calls made and successful per department as stored.
SELECT area, CAST(sum(calls_made) AS BIGINT) AS total_calls_made,
       CAST(sum(calls_successful) AS BIGINT) AS total_calls_successful
FROM employee_calls GROUP BY area
