WITH elig AS (
  SELECT DISTINCT schema_name AS tenant FROM customers
  WHERE tenant_id IS NOT NULL AND schema_provisioned
    AND (starts_with(schema_name, 'acct') OR starts_with(schema_name, 'org'))
), ocp_t AS (
  SELECT DISTINCT c.schema_name AS tenant FROM customers c JOIN providers p ON p.customer_id = c.id
  WHERE p.type = 'OCP' AND c.schema_name IN (SELECT tenant FROM elig)),
ncm AS (
  SELECT u.tenant AS customer, rp.provider_id, rp.cluster_id, u.node,
    CAST(date_trunc('month', rp.report_period_start AT TIME ZONE 'UTC') AS DATE) AS report_month,
    CAST(round(max(u.node_capacity_cpu_cores), 0) AS BIGINT) AS cpu_cores,
    CAST(round(max(u.node_capacity_memory_gigabytes), 0) AS BIGINT) AS memory_gigabytes
  FROM ocp_usage u JOIN (SELECT DISTINCT * FROM report_periods) rp ON rp.tenant = u.tenant AND rp.id = u.report_period_id
  WHERE u.tenant IN (SELECT tenant FROM ocp_t) AND u.usage_start >= DATE '2023-12-01' AND u.usage_start < DATE '2024-02-01'
  GROUP BY ALL), ext AS (
  SELECT c.id, COALESCE(c.account_id, 'unknown') AS account_id, c.org_id, c.schema_name,
         list_sort(list(DISTINCT d.domain)) AS domain
  FROM customers c
  JOIN (SELECT customer_id,
               CASE WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) END AS domain
        FROM users) d ON d.customer_id = c.id
  WHERE c.org_id IS NOT NULL AND c.org_id NOT IN ('11000004', '11000007')
    AND d.domain IS NOT NULL AND d.domain <> 'house.example'
  GROUP BY c.id, c.account_id, c.org_id, c.schema_name
)
SELECT e.account_id, n.provider_id, n.cluster_id, n.node, n.report_month, n.cpu_cores, n.memory_gigabytes, e.org_id
FROM ncm n JOIN ext e ON e.schema_name = n.customer
