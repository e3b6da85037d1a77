WITH numbered AS (
  SELECT company, outcome, row_number() OVER one AS attempt_no,
         count(*) FILTER (outcome = 'sale') OVER (one ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sales_before
  FROM (SELECT DISTINCT attempt_id, company, started_at, outcome FROM call_attempts WHERE company IS NOT NULL)
  WINDOW one AS (PARTITION BY company ORDER BY started_at, attempt_id)
)
SELECT attempt_no, count(*) AS companies, count(*) FILTER (outcome = 'sale') AS won,
       count(*) FILTER (outcome = 'sale') / count(*) AS win_rate
FROM numbered WHERE sales_before = 0 GROUP BY attempt_no
