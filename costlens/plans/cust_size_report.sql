WITH elig AS (
  SELECT DISTINCT schema_name AS tenant FROM customers
  WHERE tenant_id IS NOT NULL AND schema_provisioned
    AND (starts_with(schema_name, 'acct') OR starts_with(schema_name, 'org'))
), ocp_t AS (
  SELECT DISTINCT c.schema_name AS tenant FROM customers c JOIN providers p ON p.customer_id = c.id
  WHERE p.type = 'OCP' AND c.schema_name IN (SELECT tenant FROM elig)),
rp AS (SELECT DISTINCT tenant, id, provider_id, cluster_id, report_period_start FROM report_periods
       WHERE tenant IN (SELECT tenant FROM ocp_t)
         AND report_period_start >= TIMESTAMPTZ '2023-12-01 00:00:00+00'
         AND report_period_start < TIMESTAMPTZ '2024-02-01 00:00:00+00'
         AND EXISTS (SELECT 1 FROM tag_summaries t WHERE t.tenant = report_periods.tenant AND t.report_period_id = report_periods.id
                       AND t.label_source IN ('pod', 'volume'))),
tags AS (SELECT tenant, report_period_id, key || '|' || v AS tag
         FROM (SELECT tenant, report_period_id, key,
                      unnest(CASE WHEN len("values") = 0 THEN [NULL::VARCHAR] ELSE "values" END) AS v
               FROM tag_summaries WHERE label_source IN ('pod', 'volume'))),
ptag AS (SELECT tenant, report_period_id, count(DISTINCT tag) AS tc FROM tags GROUP BY ALL),
clusters AS (SELECT tenant, cluster_uuid, cluster_id FROM cluster_inventory GROUP BY ALL
             HAVING bool_or(resource_type = 'node') AND bool_or(resource_type = 'project') AND bool_or(resource_type = 'pvc')),
sized AS (
  SELECT rp.tenant AS customer, rp.provider_id, CAST(rp.report_period_start AT TIME ZONE 'UTC' AS DATE) AS report_month,
    count(DISTINCT rp.cluster_id) AS cluster_count,
    count(DISTINCT i.resource_name) FILTER (WHERE i.resource_type = 'node') AS node_count,
    count(DISTINCT i.resource_name) FILTER (WHERE i.resource_type = 'project') AS project_count,
    count(DISTINCT i.resource_name) FILTER (WHERE i.resource_type = 'pvc') AS pvc_count,
    max(COALESCE(ptag.tc, 0)) AS tag_count
  FROM rp JOIN clusters c ON c.tenant = rp.tenant AND c.cluster_id = rp.cluster_id
  JOIN cluster_inventory i ON i.tenant = c.tenant AND i.cluster_uuid = c.cluster_uuid
  LEFT JOIN ptag ON ptag.tenant = rp.tenant AND ptag.report_period_id = rp.id
  GROUP BY rp.tenant, rp.provider_id, report_month)
SELECT customer, provider_id, max(report_month) AS report_month, max(cluster_count) AS cluster_count,
  max(node_count) AS node_count, max(project_count) AS project_count, max(pvc_count) AS pvc_count, max(tag_count) AS tag_count
FROM sized GROUP BY customer, provider_id
