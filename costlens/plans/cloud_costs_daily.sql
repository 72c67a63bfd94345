WITH elig AS (
  SELECT DISTINCT schema_name AS tenant FROM customers
  WHERE tenant_id IS NOT NULL AND schema_provisioned
    AND (starts_with(schema_name, 'acct') OR starts_with(schema_name, 'org'))
    AND schema_name <> 'org11000006'
), cal AS (
  SELECT e.tenant, CAST(d AS DATE) AS date
  FROM elig e CROSS JOIN range(DATE '2023-11-01', DATE '2024-01-31', INTERVAL 1 DAY) t(d)
),
lines AS (SELECT * FROM cloud_costs WHERE tenant IN (SELECT tenant FROM elig)
          AND usage_start >= DATE '2023-11-01' AND usage_start < DATE '2024-02-01'),
per_cur AS (
  SELECT tenant, usage_start, cloud, currency, sum(cost) AS cost, sum(amortized_cost) AS am, sum(credit_amount) AS cr
  FROM lines GROUP BY ALL),
conv AS (
  SELECT p.*, CAST(r.exchange_rate AS DOUBLE) AS rate FROM per_cur p JOIN exchange_rates r ON r.currency_type = lower(p.currency)),
aws AS (SELECT tenant, usage_start AS date, sum(cost / rate) AS u, sum(am / rate) AS a FROM conv WHERE cloud = 'AWS' GROUP BY ALL),
az AS (SELECT tenant, usage_start AS date, sum(cost / rate) AS p FROM conv WHERE cloud = 'Azure' GROUP BY ALL),
gcp AS (SELECT tenant, usage_start AS date, sum(cost / rate) AS u, sum(cost / rate + cr / rate) AS t FROM conv WHERE cloud = 'GCP' GROUP BY ALL),
facts AS (
  SELECT tenant, date, aws.u AS aws_u, aws.a AS aws_a, az.p AS az_p, gcp.u AS gcp_u, gcp.t AS gcp_t
  FROM aws FULL JOIN az USING (tenant, date) FULL JOIN gcp USING (tenant, date))
SELECT cal.tenant AS schema, cal.date AS date,
  CAST(round(f.aws_u, 2) AS DECIMAL(33,2)) AS aws_unblended_cost, CAST(round(f.aws_a, 2) AS DECIMAL(33,2)) AS aws_calculated_amortized_cost,
  CAST(round(f.az_p, 2) AS DECIMAL(33,2)) AS azure_pretax_cost, CAST(round(f.gcp_u, 2) AS DECIMAL(33,2)) AS gcp_unblended_cost, CAST(round(f.gcp_t, 2) AS DECIMAL(33,2)) AS gcp_total
FROM cal FULL JOIN facts f ON cal.tenant = f.tenant AND cal.date = f.date
