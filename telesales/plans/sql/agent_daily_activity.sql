-- Per employee and UTC day: attempts, conversations, sales and talk time.
WITH a AS (SELECT DISTINCT * FROM call_attempts)
SELECT caller_id, CAST(timezone('UTC', started_at) AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE outcome IN ('sale', 'no_sale')) AS reached,
       count(*) FILTER (WHERE outcome = 'sale') AS sales,
       CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS talk_s
FROM a GROUP BY 1, 2
