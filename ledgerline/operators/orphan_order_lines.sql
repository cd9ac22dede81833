-- Distinct order-line ids whose order id names no CRM order, with their copy count.
SELECT l.id, min(l.order_id) AS order_id, count(*) AS copies
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM crm_orders o WHERE o.id = l.order_id)
GROUP BY l.id
