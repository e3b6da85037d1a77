-- Sales amount text as a double, NULL when it is not a plain number.
SELECT id, sales_amount,
       TRY_CAST(NULLIF(regexp_extract(sales_amount, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS amount
FROM employee_sales
