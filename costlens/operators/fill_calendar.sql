WITH elig AS (
  SELECT DISTINCT schema_name AS tenant FROM customers
  WHERE tenant_id IS NOT NULL AND schema_provisioned
    AND (starts_with(schema_name, 'acct') OR starts_with(schema_name, 'org'))
), days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2023-11-01', DATE '2024-01-31', INTERVAL 1 DAY) t(d))
SELECT e.tenant, days.date, (SELECT count(*) FROM cloud_costs c WHERE c.tenant = e.tenant AND c.usage_start = days.date) AS cost_rows
FROM elig e CROSS JOIN days WHERE e.tenant <> 'org11000006'
