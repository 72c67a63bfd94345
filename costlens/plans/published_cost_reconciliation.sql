WITH lines AS (
  SELECT cloud AS platform, tenant, currency, usage_start, cost AS amount FROM cloud_costs WHERE cost IS NOT NULL
  UNION ALL SELECT 'OCP', tenant, raw_currency, usage_start, infrastructure_raw_cost FROM ocp_usage
  WHERE infrastructure_raw_cost IS NOT NULL
), judged AS (
  SELECT *, CASE
    WHEN platform NOT IN ('AWS', 'Azure', 'GCP', 'OCP') THEN 'other_platform'
    WHEN usage_start < '2023-11-01' THEN 'before_window'
    WHEN usage_start >= '2024-02-01' THEN 'after_window'
    WHEN tenant NOT IN (SELECT schema_name FROM customers WHERE schema_name IS NOT NULL) THEN 'unknown_tenant'
    WHEN tenant = 'org11000006' OR NOT regexp_matches(tenant, '^(acct|org)') OR tenant NOT IN (
      SELECT schema_name FROM customers WHERE tenant_id IS NOT NULL AND schema_provisioned) THEN 'left_out_tenant'
    WHEN currency IS NULL OR lower(currency) NOT IN (SELECT currency_type FROM exchange_rates) THEN 'no_rate'
    WHEN usage_start > '2024-01-30' THEN 'undated' ELSE 'published' END AS outcome
  FROM lines
)
SELECT platform, currency, outcome, count(*) AS line_count, count(DISTINCT tenant) AS tenant_count, sum(amount) AS amount
FROM judged GROUP BY ALL
