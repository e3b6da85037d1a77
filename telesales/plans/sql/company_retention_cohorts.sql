WITH bought AS (
  SELECT DISTINCT lower(trim(company)) AS company, CAST(date_trunc('month', call_time AT TIME ZONE 'UTC') AS DATE) AS month
  FROM sales_calls WHERE company IS NOT NULL AND call_time IS NOT NULL AND quantity > 0
),
firsts AS (SELECT company, min(month) AS cohort FROM bought GROUP BY company),
sizes AS (SELECT cohort, count(*) AS companies FROM firsts GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month) AS months_since, companies, count(*) AS active,
       count(*) / companies AS retention
FROM bought JOIN firsts USING (company) JOIN sizes USING (cohort) GROUP BY cohort, month, companies
