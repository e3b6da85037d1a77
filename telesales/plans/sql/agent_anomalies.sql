-- Employees whose success rate lies more than three standard deviations from the department mean.
WITH c AS (
  SELECT DISTINCT id, area, calls_made, calls_successful FROM employee_calls
  WHERE area IS NOT NULL AND calls_made > 0 AND calls_successful IS NOT NULL
), r AS (
  SELECT id, area, calls_successful / CAST(calls_made AS DOUBLE) AS rate FROM c
), s AS (
  SELECT area, avg(rate) AS mu, stddev_pop(rate) AS sd FROM r GROUP BY area
)
SELECT r.id, r.area, r.rate, (r.rate - s.mu) / s.sd AS z
FROM r JOIN s ON r.area = s.area
WHERE s.sd > 0 AND abs((r.rate - s.mu) / s.sd) > 3
