-- Per employee: first and last attempt, attempts and active UTC days.
SELECT caller_id, min(started_at) AS first_started_at, max(started_at) AS last_started_at,
       count(DISTINCT attempt_id) AS attempts,
       count(DISTINCT CAST(timezone('UTC', started_at) AS DATE)) AS active_days
FROM call_attempts GROUP BY caller_id
