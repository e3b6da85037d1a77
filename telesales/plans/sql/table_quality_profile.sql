-- Rows, NULLs and distinct non-NULL values of every input column.
SELECT 'employee_calls' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) - count(id) AS nulls, count(DISTINCT id) AS "distinct" FROM employee_calls
UNION ALL
SELECT 'employee_calls' AS table_name, 'area' AS column_name, count(*) AS rows, count(*) - count(area) AS nulls, count(DISTINCT area) AS "distinct" FROM employee_calls
UNION ALL
SELECT 'employee_calls' AS table_name, 'calls_made' AS column_name, count(*) AS rows, count(*) - count(calls_made) AS nulls, count(DISTINCT calls_made) AS "distinct" FROM employee_calls
UNION ALL
SELECT 'employee_calls' AS table_name, 'calls_successful' AS column_name, count(*) AS rows, count(*) - count(calls_successful) AS nulls, count(DISTINCT calls_successful) AS "distinct" FROM employee_calls
UNION ALL
SELECT 'employee_sales' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) - count(id) AS nulls, count(DISTINCT id) AS "distinct" FROM employee_sales
UNION ALL
SELECT 'employee_sales' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) - count(name) AS nulls, count(DISTINCT name) AS "distinct" FROM employee_sales
UNION ALL
SELECT 'employee_sales' AS table_name, 'address' AS column_name, count(*) AS rows, count(*) - count(address) AS nulls, count(DISTINCT address) AS "distinct" FROM employee_sales
UNION ALL
SELECT 'employee_sales' AS table_name, 'sales_amount' AS column_name, count(*) AS rows, count(*) - count(sales_amount) AS nulls, count(DISTINCT sales_amount) AS "distinct" FROM employee_sales
UNION ALL
SELECT 'sales_calls' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) - count(id) AS nulls, count(DISTINCT id) AS "distinct" FROM sales_calls
UNION ALL
SELECT 'sales_calls' AS table_name, 'caller_id' AS column_name, count(*) AS rows, count(*) - count(caller_id) AS nulls, count(DISTINCT caller_id) AS "distinct" FROM sales_calls
UNION ALL
SELECT 'sales_calls' AS table_name, 'company' AS column_name, count(*) AS rows, count(*) - count(company) AS nulls, count(DISTINCT company) AS "distinct" FROM sales_calls
UNION ALL
SELECT 'sales_calls' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) - count(city) AS nulls, count(DISTINCT city) AS "distinct" FROM sales_calls
UNION ALL
SELECT 'sales_calls' AS table_name, 'country' AS column_name, count(*) AS rows, count(*) - count(country) AS nulls, count(DISTINCT country) AS "distinct" FROM sales_calls
UNION ALL
SELECT 'sales_calls' AS table_name, 'product_sold' AS column_name, count(*) AS rows, count(*) - count(product_sold) AS nulls, count(DISTINCT product_sold) AS "distinct" FROM sales_calls
UNION ALL
SELECT 'sales_calls' AS table_name, 'quantity' AS column_name, count(*) AS rows, count(*) - count(quantity) AS nulls, count(DISTINCT quantity) AS "distinct" FROM sales_calls
UNION ALL
SELECT 'sales_calls' AS table_name, 'age' AS column_name, count(*) AS rows, count(*) - count(age) AS nulls, count(DISTINCT age) AS "distinct" FROM sales_calls
UNION ALL
SELECT 'sales_calls' AS table_name, 'call_time' AS column_name, count(*) AS rows, count(*) - count(call_time) AS nulls, count(DISTINCT call_time) AS "distinct" FROM sales_calls
UNION ALL
SELECT 'call_attempts' AS table_name, 'attempt_id' AS column_name, count(*) AS rows, count(*) - count(attempt_id) AS nulls, count(DISTINCT attempt_id) AS "distinct" FROM call_attempts
UNION ALL
SELECT 'call_attempts' AS table_name, 'caller_id' AS column_name, count(*) AS rows, count(*) - count(caller_id) AS nulls, count(DISTINCT caller_id) AS "distinct" FROM call_attempts
UNION ALL
SELECT 'call_attempts' AS table_name, 'company' AS column_name, count(*) AS rows, count(*) - count(company) AS nulls, count(DISTINCT company) AS "distinct" FROM call_attempts
UNION ALL
SELECT 'call_attempts' AS table_name, 'country' AS column_name, count(*) AS rows, count(*) - count(country) AS nulls, count(DISTINCT country) AS "distinct" FROM call_attempts
UNION ALL
SELECT 'call_attempts' AS table_name, 'started_at' AS column_name, count(*) AS rows, count(*) - count(started_at) AS nulls, count(DISTINCT started_at) AS "distinct" FROM call_attempts
UNION ALL
SELECT 'call_attempts' AS table_name, 'duration_s' AS column_name, count(*) AS rows, count(*) - count(duration_s) AS nulls, count(DISTINCT duration_s) AS "distinct" FROM call_attempts
UNION ALL
SELECT 'call_attempts' AS table_name, 'outcome' AS column_name, count(*) AS rows, count(*) - count(outcome) AS nulls, count(DISTINCT outcome) AS "distinct" FROM call_attempts
UNION ALL
SELECT 'call_attempts' AS table_name, 'received_at' AS column_name, count(*) AS rows, count(*) - count(received_at) AS nulls, count(DISTINCT received_at) AS "distinct" FROM call_attempts
UNION ALL
SELECT 'call_attempts' AS table_name, 'notes' AS column_name, count(*) AS rows, count(*) - count(notes) AS nulls, count(DISTINCT notes) AS "distinct" FROM call_attempts
