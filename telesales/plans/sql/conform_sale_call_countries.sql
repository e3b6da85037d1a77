SELECT s.id, s.caller_id, s.company, s.city, a.country, s.product_sold, s.quantity, s.age, s.call_time
FROM (SELECT DISTINCT * FROM sales_calls) s
JOIN (SELECT DISTINCT * FROM country_aliases WHERE country IS NOT NULL) a ON a.alias = s.country
