WITH sales AS (
  SELECT DISTINCT id, caller_id, lower(trim(company)) AS company, call_time, quantity FROM sales_calls WHERE quantity > 0
),
talks AS (
  SELECT DISTINCT attempt_id, caller_id, lower(trim(company)) AS company, started_at
  FROM call_attempts WHERE outcome IN ('sale', 'no_sale') AND company IS NOT NULL
),
pairs AS (
  SELECT s.id, s.caller_id AS seller, t.caller_id AS talker, s.quantity, count(t.attempt_id) OVER (PARTITION BY s.id) AS talks
  FROM sales s LEFT JOIN talks t
    ON t.company = s.company AND t.started_at <= s.call_time AND t.started_at > s.call_time - INTERVAL 30 DAY
),
parts AS (
  SELECT coalesce(talker, seller) AS caller_id, quantity / greatest(talks, 1) AS credit, 0 AS sold FROM pairs
  UNION ALL
  SELECT caller_id, 0, quantity FROM sales
)
SELECT caller_id, sum(credit) AS credit, sum(sold)::BIGINT AS sold FROM parts GROUP BY caller_id
