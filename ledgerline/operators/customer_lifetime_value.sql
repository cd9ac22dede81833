-- Per customer phone (digits, a leading 8 of 11 digits read as 7): orders, first and
-- last order, total spent, distinct shops and cancellations (status 5).
WITH o AS (
    SELECT *, regexp_replace(phone_key, '[^0-9]', '', 'g') AS d
    FROM crm_orders WHERE created_at IS NOT NULL
), c AS (
    SELECT *, CASE WHEN length(d) = 11 AND d LIKE '8%' THEN '7' || substr(d, 2) ELSE d END AS customer
    FROM o WHERE length(d) > 0
)
SELECT customer, count(*) AS orders, min(created_at) AS first_order_at,
       max(created_at) AS last_order_at,
       CAST(coalesce(sum(order_sum), 0) AS DECIMAL(28, 2)) AS total_spent,
       count(DISTINCT shop_id) AS shops,
       count(*) FILTER (WHERE status_id = 5) AS cancelled
FROM c GROUP BY customer
