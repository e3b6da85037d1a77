-- Call counts with the number of unsuccessful calls appended.
SELECT id, area, calls_made, calls_successful, calls_made - calls_successful AS calls_unsuccessful FROM employee_calls
