-- Order-sales fact of 2020-01-01 00:00:00 to 2020-01-31 00:00:00 UTC (both inclusive):
-- one row per order number with lines, header of the lowest order id,
-- cost of goods rounded half away from zero, and line count.
WITH o AS (
    SELECT * FROM crm_orders
    WHERE created_at BETWEEN TIMESTAMPTZ '2020-01-01 00:00:00+00' AND TIMESTAMPTZ '2020-01-31 00:00:00+00'
), per_order AS (
    SELECT l.order_id, sum(v.prime_cost) AS cost, count(*) AS n
    FROM order_lines l
    JOIN o ON o.id = l.order_id
    LEFT JOIN variants v ON v.id = l.item_modification_id
    GROUP BY l.order_id
), ranked AS (
    SELECT o.*,
           row_number() OVER (PARTITION BY o.order_number ORDER BY o.id) AS rk,
           sum(p.cost) OVER (PARTITION BY o.order_number) AS cost_total,
           sum(p.n) OVER (PARTITION BY o.order_number) AS n_total
    FROM o JOIN per_order p ON p.order_id = o.id
)
SELECT r.order_number, r.created_at, r.phone_key, r.client_name,
       CAST(round(r.cost_total) AS BIGINT) AS net_price, r.order_sum,
       s.title_eng AS project_name, st.slug AS order_status, r.dop_trata AS extra_expence,
       CAST(r.n_total AS BIGINT) AS item_count
FROM ranked r
LEFT JOIN shops s ON s.id = r.shop_id
LEFT JOIN order_statuses st ON st.id = r.status_id
WHERE r.rk = 1
