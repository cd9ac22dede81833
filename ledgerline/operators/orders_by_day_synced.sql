-- Daily order summary per shop over the synced order-sales rows at 2020-07-01 12:00:00 UTC.
WITH o AS (
    SELECT * FROM crm_orders
    WHERE created_at BETWEEN TIMESTAMPTZ '2017-01-01 00:00:01+00' AND TIMESTAMPTZ '2020-07-01 12:00:00+00'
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
), facts AS (
    SELECT r.created_at, CAST(round(r.cost_total) AS BIGINT) AS net_price, r.order_sum,
           s.title_eng AS project_name, r.dop_trata AS extra_expence, r.n_total AS item_count
    FROM ranked r LEFT JOIN shops s ON s.id = r.shop_id
    WHERE r.rk = 1
)
SELECT CAST(timezone('UTC', created_at) AS DATE) AS period, project_name,
       count(*) AS order_count, sum(order_sum) AS order_sum, CAST(sum(net_price) AS BIGINT) AS net_price,
       sum(extra_expence) AS extra_expence, CAST(sum(item_count) AS BIGINT) AS item_count
FROM facts
GROUP BY 1, 2
