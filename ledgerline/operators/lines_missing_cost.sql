-- Monthly share of order lines (repeats included) whose cost of goods is unknown.
SELECT CAST(date_trunc('month', timezone('UTC', o.created_at)) AS DATE) AS month,
       count(*) AS lines,
       count(*) FILTER (WHERE l.item_modification_id IS NULL) AS null_variant,
       count(*) FILTER (WHERE l.item_modification_id IS NOT NULL AND v.id IS NULL) AS unknown_variant,
       count(*) FILTER (WHERE v.id IS NOT NULL AND v.prime_cost IS NULL) AS null_cost,
       (count(*) FILTER (WHERE l.item_modification_id IS NULL)
        + count(*) FILTER (WHERE l.item_modification_id IS NOT NULL AND v.id IS NULL)
        + count(*) FILTER (WHERE v.id IS NOT NULL AND v.prime_cost IS NULL)) / count(*) AS missing_share
FROM order_lines l
JOIN crm_orders o ON o.id = l.order_id AND o.created_at IS NOT NULL
LEFT JOIN variants v ON v.id = l.item_modification_id
GROUP BY 1
