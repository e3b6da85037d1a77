-- Sale rate by ISO weekday and UTC hour of the call start.
WITH a AS (SELECT DISTINCT attempt_id, started_at, outcome FROM call_attempts)
SELECT CAST(isodow(timezone('UTC', started_at)) AS BIGINT) AS weekday,
       CAST(hour(timezone('UTC', started_at)) AS BIGINT) AS hour,
       count(*) AS attempts, count(*) FILTER (WHERE outcome = 'sale') AS sales,
       count(*) FILTER (WHERE outcome = 'sale') / CAST(count(*) AS DOUBLE) AS sale_rate
FROM a GROUP BY 1, 2
