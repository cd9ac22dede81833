-- Order numbers carried by two or more CRM order ids.
SELECT order_number, count(*) AS ids, min(id) AS min_id, max(id) AS max_id,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM crm_orders GROUP BY order_number HAVING count(*) >= 2
