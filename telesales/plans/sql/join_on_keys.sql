-- Employees joined one-to-many to their sale calls, both keys kept.
SELECT c.id, c.area, c.calls_made, c.calls_successful, f.id AS sale_id, f.caller_id, f.company, f.city,
       f.country, f.product_sold, f.quantity, f.age, f.call_time
FROM employee_calls c JOIN sales_calls f ON c.id = f.caller_id
