-- Four-column order-sales rows a sync from an empty table leaves at 2020-07-01 12:00:00 UTC:
-- lines in status 4 or 5 of orders created from 2017-01-01 00:00:01, both ends inclusive.
WITH counted AS (
    SELECT o.id, o.order_number, o.created_at, o.order_sum, sum(v.prime_cost) AS cost
    FROM crm_orders o
    JOIN order_lines l ON l.order_id = o.id AND l.status_id IN (4, 5)
    LEFT JOIN variants v ON v.id = l.item_modification_id
    WHERE o.created_at BETWEEN TIMESTAMPTZ '2017-01-01 00:00:01+00' AND TIMESTAMPTZ '2020-07-01 12:00:00+00'
    GROUP BY ALL
)
SELECT order_number, arg_min(created_at, id) AS created_at, CAST(round(sum(cost)) AS BIGINT) AS net_price,
       arg_min(order_sum, id) AS order_sum
FROM counted GROUP BY order_number
