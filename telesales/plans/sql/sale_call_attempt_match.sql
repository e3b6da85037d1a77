WITH calls AS (SELECT DISTINCT id, caller_id, company, call_time FROM sales_calls),
won AS (SELECT DISTINCT attempt_id, caller_id, company, started_at FROM call_attempts WHERE outcome = 'sale'),
ranked AS (
  SELECT c.id, w.attempt_id, w.started_at,
         row_number() OVER (PARTITION BY c.id ORDER BY w.started_at DESC, w.attempt_id DESC) AS place
  FROM calls c
  JOIN won w ON w.caller_id = c.caller_id AND lower(trim(w.company)) = lower(trim(c.company)) AND w.started_at <= c.call_time
)
SELECT c.id, c.caller_id, c.call_time, r.attempt_id, r.started_at,
       (epoch_us(c.call_time) - epoch_us(r.started_at)) // 1000000 AS lag_s
FROM calls c LEFT JOIN ranked r ON r.id = c.id AND r.place = 1
