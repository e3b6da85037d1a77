-- Sales amounts as whole euros with thousands separators.
WITH parsed AS (SELECT id, sales_amount, TRY_CAST(NULLIF(regexp_extract(sales_amount, '^\s*(-?[0-9]+(\.[0-9]{1,2})?)\s*$', 1), '') AS DECIMAL(18,2)) AS amount FROM employee_sales)
SELECT id, sales_amount,
       CASE WHEN amount IS NULL THEN NULL ELSE format('{:,}', CAST(round_even(amount, 0) AS BIGINT)) END AS amount_text
FROM parsed
