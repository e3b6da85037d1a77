-- Per call day: attempts logged more than an hour after the call started.
WITH a AS (SELECT DISTINCT attempt_id, started_at, received_at FROM call_attempts)
SELECT CAST(timezone('UTC', started_at) AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(started_at) > 3600000000) AS late,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(started_at) > 3600000000) / CAST(count(*) AS DOUBLE) AS late_share,
       CAST(max(epoch_us(received_at) - epoch_us(started_at)) // 1000000 AS BIGINT) AS max_lag_s
FROM a GROUP BY 1
