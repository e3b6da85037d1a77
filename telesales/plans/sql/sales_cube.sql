WITH cells AS (
  SELECT coalesce(lower(trim(e.area)), 'unknown') AS area, coalesce(a.country, 'unknown') AS country,
         coalesce(lower(trim(s.product_sold)), 'unknown') AS product, lower(trim(s.company)) AS company, s.quantity
  FROM (SELECT DISTINCT id, caller_id, company, country, product_sold, quantity FROM sales_calls) s
  LEFT JOIN (SELECT DISTINCT id, area FROM employee_calls) e ON e.id = s.caller_id
  LEFT JOIN (SELECT DISTINCT alias, country FROM country_aliases) a ON a.alias = s.country
)
SELECT area, country, product, count(*) AS sale_calls, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       count(DISTINCT company) AS companies
FROM cells GROUP BY CUBE (area, country, product)
