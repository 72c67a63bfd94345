WITH elig AS (
  SELECT DISTINCT schema_name AS tenant FROM customers
  WHERE tenant_id IS NOT NULL AND schema_provisioned
    AND (starts_with(schema_name, 'acct') OR starts_with(schema_name, 'org'))
)
SELECT e.tenant AS customer,
  (SELECT count(DISTINCT key) FROM tag_summaries t WHERE t.tenant = e.tenant AND t.platform = 'OCP') AS openshift_label_key_count,
  (SELECT count(DISTINCT key) FROM tag_summaries t WHERE t.tenant = e.tenant AND t.platform = 'AWS') AS aws_tag_key_count,
  (SELECT count(DISTINCT key) FROM tag_summaries t WHERE t.tenant = e.tenant AND t.platform = 'Azure') AS azure_tag_key_count,
  (SELECT count(DISTINCT key) FROM tag_summaries t WHERE t.tenant = e.tenant AND t.platform = 'GCP') AS gcp_label_key_count
FROM elig e
