-- Per UTC month: distinct ordering customers, how many ordered for the first time, the rest.
WITH o AS (
    SELECT created_at, regexp_replace(phone_key, '[^0-9]', '', 'g') AS d
    FROM crm_orders WHERE created_at IS NOT NULL
), c AS (
    SELECT CASE WHEN length(d) = 11 AND d LIKE '8%' THEN '7' || substr(d, 2) ELSE d END AS customer,
           CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month
    FROM o WHERE length(d) > 0
), m AS (
    SELECT DISTINCT customer, month, min(month) OVER (PARTITION BY customer) AS first_month FROM c
)
SELECT month, count(*) AS customers,
       count(*) FILTER (WHERE month = first_month) AS new_customers,
       count(*) FILTER (WHERE month <> first_month) AS returning_customers
FROM m GROUP BY month
