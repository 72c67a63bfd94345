SELECT count(DISTINCT id) AS count FROM customers c
WHERE tenant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM providers p WHERE p.customer_id = c.id)
