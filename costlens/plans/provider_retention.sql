WITH cohort AS (
  SELECT uuid, date_trunc('month', created_timestamp AT TIME ZONE 'UTC')::DATE AS cohort FROM providers
  WHERE customer_id IN (
    SELECT c.id FROM customers c JOIN users u ON u.customer_id = c.id
    WHERE c.org_id NOT IN ('11000004', '11000007') AND instr(email, '@') > 0
      AND substr(email, instr(email, '@') + 1) <> 'house.example')
), lines AS (
  SELECT source_uuid, date_trunc('month', usage_start)::DATE AS usage FROM cloud_costs
  UNION SELECT source_uuid, date_trunc('month', usage_start)::DATE FROM ocp_usage
), months AS (
  SELECT unnest(generate_series((SELECT min(usage) FROM lines), DATE '2024-01-01', INTERVAL 1 MONTH))::DATE AS usage
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, strftime(m.usage, '%Y-%m') AS usage_month,
       count(DISTINCT uuid) AS providers, count(DISTINCT l.source_uuid) AS active_providers
FROM cohort JOIN months m ON m.usage >= cohort LEFT JOIN lines l ON l.source_uuid = uuid AND l.usage = m.usage
GROUP BY cohort, m.usage
