-- Per department: employees and those whose address holds a Dutch postcode.
WITH people AS (
  SELECT DISTINCT c.id, c.area, s.address FROM employee_calls c JOIN employee_sales s ON c.id = s.id
)
SELECT area, count(*) AS employees,
       count(*) FILTER (WHERE regexp_matches(address, '\d{4}\s?[A-Z]{2}')) AS with_postcode,
       count(*) FILTER (WHERE regexp_matches(address, '\d{4}\s?[A-Z]{2}')) / CAST(count(*) AS DOUBLE) AS share
FROM people GROUP BY area
