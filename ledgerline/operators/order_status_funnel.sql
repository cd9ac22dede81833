-- Orders per (shop, UTC month, status) with their share of the (shop, month).
WITH c AS (
    SELECT s.title_eng AS shop, CAST(date_trunc('month', timezone('UTC', o.created_at)) AS DATE) AS month,
           st.slug AS order_status, count(*) AS orders
    FROM crm_orders o
    LEFT JOIN shops s ON s.id = o.shop_id
    LEFT JOIN order_statuses st ON st.id = o.status_id
    WHERE o.created_at IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT shop, month, order_status, orders,
       orders / sum(orders) OVER (PARTITION BY shop, month) AS share
FROM c
