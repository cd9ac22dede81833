-- Each UTC month's ten variants with most order lines, ties by smaller id.
WITH counts AS (
    SELECT CAST(date_trunc('month', timezone('UTC', o.created_at)) AS DATE) AS month,
           v.id AS variant_id, v.sku, count(*) AS lines
    FROM order_lines l
    JOIN crm_orders o ON o.id = l.order_id AND o.created_at IS NOT NULL
    JOIN variants v ON v.id = l.item_modification_id
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY lines DESC, variant_id) AS INTEGER) AS rank
    FROM counts
)
SELECT month, rank, variant_id, sku, lines FROM ranked WHERE rank <= 10
