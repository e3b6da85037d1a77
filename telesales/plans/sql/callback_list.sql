WITH known AS (
  SELECT DISTINCT attempt_id, company, started_at, caller_id, outcome, outcome IN ('sale', 'no_sale') AS reached
  FROM call_attempts
  WHERE company IS NOT NULL AND outcome IN ('sale', 'no_sale', 'no_answer', 'busy', 'voicemail')
),
latest AS (
  SELECT *, row_number() OVER last_first AS place,
         count(*) FILTER (reached) OVER (last_first ROWS UNBOUNDED PRECEDING) AS answers
  FROM known WINDOW last_first AS (PARTITION BY company ORDER BY started_at DESC, attempt_id DESC)
)
SELECT company, count(*) FILTER (answers = 0) AS tries, max(started_at) FILTER (reached) AS last_reached_at,
       max(started_at) FILTER (place = 1) AS last_tried_at, max(caller_id) FILTER (place = 1) AS last_caller_id,
       max(outcome) FILTER (place = 1) AS last_outcome
FROM latest GROUP BY company HAVING count(*) FILTER (answers = 0) > 0
