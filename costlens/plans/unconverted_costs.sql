WITH elig AS (
  SELECT DISTINCT schema_name AS tenant FROM customers
  WHERE tenant_id IS NOT NULL AND schema_provisioned
    AND (starts_with(schema_name, 'acct') OR starts_with(schema_name, 'org'))
    AND schema_name <> 'org11000006')
SELECT tenant, cloud, currency, count(*) AS line_count, CAST(sum(cost) AS DECIMAL(38,9)) AS cost,
  min(usage_start) AS first_day, max(usage_start) AS last_day
FROM cloud_costs
WHERE tenant IN (SELECT tenant FROM elig)
  AND usage_start >= DATE '2023-11-01' AND usage_start < DATE '2024-02-01'
  AND (currency IS NULL OR lower(currency) NOT IN (SELECT currency_type FROM exchange_rates))
GROUP BY tenant, cloud, currency
