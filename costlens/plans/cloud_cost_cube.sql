WITH elig AS (
  SELECT DISTINCT schema_name AS tenant FROM customers
  WHERE tenant_id IS NOT NULL AND schema_provisioned
    AND (starts_with(schema_name, 'acct') OR starts_with(schema_name, 'org'))
    AND schema_name <> 'org11000006'),
per_cur AS (
  SELECT tenant, cloud, source_uuid, strftime(usage_start, '%Y-%m') AS month, currency, sum(cost) AS cost
  FROM cloud_costs
  WHERE tenant IN (SELECT tenant FROM elig)
    AND usage_start >= DATE '2023-11-01' AND usage_start < DATE '2024-02-01'
  GROUP BY ALL),
account_months AS (
  SELECT tenant, cloud, source_uuid, month,
    CAST(round(sum(CAST(cost AS DOUBLE) / CAST(r.exchange_rate AS DOUBLE)), 2) AS DECIMAL(38,2)) AS cost
  FROM per_cur JOIN exchange_rates r ON r.currency_type = lower(per_cur.currency)
  GROUP BY tenant, cloud, source_uuid, month)
SELECT
  coalesce(nullif(concat_ws('+',
    CASE WHEN grouping(tenant) = 0 THEN 'tenant' END, CASE WHEN grouping(cloud) = 0 THEN 'cloud' END,
    CASE WHEN grouping(source_uuid) = 0 THEN 'source_uuid' END, CASE WHEN grouping(month) = 0 THEN 'month' END), ''), 'all') AS level,
  tenant, cloud, source_uuid, month, count(DISTINCT source_uuid) AS accounts, CAST(sum(cost) AS DECIMAL(38,2)) AS cost
FROM account_months
GROUP BY GROUPING SETS ((tenant, cloud, source_uuid, month), (tenant, cloud, month), (tenant, month), (cloud, month), (month), (tenant), (cloud), ())
