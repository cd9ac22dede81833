-- Orders and revenue of the CRM per shop, month and what became of them in the order-sales rows
-- of 2017-01-01 00:00:01 to 2020-07-01 12:00:00 UTC.
WITH judged AS (
    SELECT *, coalesce(created_at BETWEEN TIMESTAMPTZ '2017-01-01 00:00:01+00'
                       AND TIMESTAMPTZ '2020-07-01 12:00:00+00', false) AS inside,
           id IS NOT NULL AND EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.id) AS has_lines
    FROM crm_orders o
), ranked AS (
    SELECT *, min(CASE WHEN inside AND has_lines THEN id END) OVER (PARTITION BY order_number) AS lowest
    FROM judged
)
SELECT (SELECT min(s.title_eng) FROM shops s WHERE s.id = r.shop_id) AS shop,
       CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
       CASE WHEN NOT inside THEN 'outside' WHEN NOT has_lines THEN 'no_lines'
            WHEN id = lowest THEN 'reported' ELSE 'merged' END AS outcome,
       count(*) AS orders, CAST(coalesce(sum(order_sum), 0) AS DECIMAL(28, 2)) AS order_sum
FROM ranked r GROUP BY ALL
