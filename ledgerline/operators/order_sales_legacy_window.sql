-- Legacy four-column fact of 2020-01-01 00:00:00 to 2020-01-31 00:00:00 UTC:
-- only lines in status 4 or 5 count; orders without such a line vanish.
WITH o AS (
    SELECT * FROM crm_orders
    WHERE created_at BETWEEN TIMESTAMPTZ '2020-01-01 00:00:00+00' AND TIMESTAMPTZ '2020-01-31 00:00:00+00'
), per_order AS (
    SELECT l.order_id, sum(v.prime_cost) AS cost
    FROM order_lines l
    JOIN o ON o.id = l.order_id
    LEFT JOIN variants v ON v.id = l.item_modification_id
    WHERE l.status_id IN (4, 5)
    GROUP BY l.order_id
), ranked AS (
    SELECT o.*,
           row_number() OVER (PARTITION BY o.order_number ORDER BY o.id) AS rk,
           sum(p.cost) OVER (PARTITION BY o.order_number) AS cost_total
    FROM o JOIN per_order p ON p.order_id = o.id
)
SELECT order_number, created_at, CAST(round(cost_total) AS BIGINT) AS net_price, order_sum
FROM ranked WHERE rk = 1
