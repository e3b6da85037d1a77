WITH calls AS (
  SELECT epoch_us(started_at) AS low, epoch_us(started_at) + duration_s * 1000000 AS high
  FROM (SELECT DISTINCT attempt_id, started_at, duration_s FROM call_attempts WHERE duration_s > 0)
),
changes AS (
  SELECT low AS instant, 1 AS change FROM calls
  UNION ALL SELECT high, -1 FROM calls
  UNION ALL SELECT day * 86400000000, 0
  FROM (SELECT unnest(range(low // 86400000000 + 1, (high - 1) // 86400000000 + 1)) AS day FROM calls)
),
counts AS (SELECT instant, sum(sum(change)) OVER (ORDER BY instant) AS calls FROM changes GROUP BY instant),
ranked AS (
  SELECT instant, calls, row_number() OVER (PARTITION BY instant // 86400000000 ORDER BY calls DESC, instant) AS place FROM counts WHERE calls > 0
)
SELECT make_date(CAST(instant // 86400000000 AS INTEGER)) AS day, CAST(calls AS BIGINT) AS peak_calls, make_timestamp(instant) AS peak_at
FROM ranked WHERE place = 1
