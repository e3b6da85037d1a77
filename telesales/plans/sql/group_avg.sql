-- Mean age of the people reached per country.
SELECT country, avg(age) AS avg_age FROM sales_calls GROUP BY country
