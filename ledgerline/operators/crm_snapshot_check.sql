-- Counts of broken references and duplicates in a CRM extract, ten checks.
SELECT 'order_lines' AS table_name, 'duplicate_row' AS check_name,
       count(*) - count(DISTINCT id) AS bad_rows FROM order_lines
UNION ALL SELECT 'order_lines', 'orphan_order', count(*) FROM order_lines l
    WHERE NOT EXISTS (SELECT 1 FROM crm_orders o WHERE o.id = l.order_id)
UNION ALL SELECT 'order_lines', 'null_variant', count(*) FROM order_lines WHERE item_modification_id IS NULL
UNION ALL SELECT 'order_lines', 'unknown_variant', count(*) FROM order_lines l
    WHERE l.item_modification_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM variants v WHERE v.id = l.item_modification_id)
UNION ALL SELECT 'order_lines', 'unknown_status', count(*) FROM order_lines l
    WHERE l.status_id IS NULL OR NOT EXISTS (SELECT 1 FROM line_statuses s WHERE s.id = l.status_id)
UNION ALL SELECT 'crm_orders', 'shared_number', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM crm_orders GROUP BY order_number HAVING count(*) > 1) t
UNION ALL SELECT 'crm_orders', 'null_created_at', count(*) FROM crm_orders WHERE created_at IS NULL
UNION ALL SELECT 'crm_orders', 'unknown_shop', count(*) FROM crm_orders o
    WHERE o.shop_id IS NULL OR NOT EXISTS (SELECT 1 FROM shops s WHERE s.id = o.shop_id)
UNION ALL SELECT 'crm_orders', 'unknown_status', count(*) FROM crm_orders o
    WHERE o.status_id IS NULL OR NOT EXISTS (SELECT 1 FROM order_statuses s WHERE s.id = o.status_id)
UNION ALL SELECT 'variants', 'null_cost', count(*) FROM variants WHERE prime_cost IS NULL
