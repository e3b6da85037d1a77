-- Mean age of people reached per country, truncated to a whole number.
SELECT country, CAST(trunc(avg(age)) AS BIGINT) AS avg_age FROM sales_calls GROUP BY country
