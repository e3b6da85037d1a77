WITH log AS (SELECT DISTINCT attempt_id, caller_id, company, started_at, received_at, outcome FROM call_attempts),
of_caller AS (
  SELECT a.attempt_id, count(*) AS attempts, count(*) FILTER (k.outcome = 'sale') AS sales
  FROM log a JOIN log k ON k.caller_id = a.caller_id AND k.received_at < a.started_at GROUP BY 1
),
of_company AS (
  SELECT a.attempt_id, count(*) AS attempts, count(*) FILTER (k.outcome = 'sale') AS sales,
         max({'started_at': k.started_at, 'id': k.attempt_id, 'outcome': k.outcome}) AS last
  FROM log a JOIN log k ON k.company = a.company AND k.received_at < a.started_at GROUP BY 1
)
SELECT attempt_id, coalesce(c.attempts, 0) AS caller_attempts, coalesce(c.sales, 0) AS caller_sales,
       coalesce(o.attempts, 0) AS company_attempts, coalesce(o.sales, 0) AS company_sales, o.last.outcome AS company_last_outcome
FROM log LEFT JOIN of_caller c USING (attempt_id) LEFT JOIN of_company o USING (attempt_id)
