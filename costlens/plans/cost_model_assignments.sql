WITH elig AS (
  SELECT DISTINCT schema_name AS tenant FROM customers
  WHERE tenant_id IS NOT NULL AND schema_provisioned
    AND (starts_with(schema_name, 'acct') OR starts_with(schema_name, 'org'))
), cm AS (SELECT DISTINCT ON (tenant, uuid) * FROM cost_models WHERE tenant IN (SELECT tenant FROM elig)),
cma AS (
  SELECT DISTINCT cm.tenant AS customer, cm.uuid AS cost_model_id, cm.source_type,
    CAST(cm.created_timestamp AT TIME ZONE 'UTC' AS DATE) AS created_timestamp,
    CAST(cm.updated_timestamp AT TIME ZONE 'UTC' AS DATE) AS updated_timestamp,
    cm.rates, cm.markup, cm.distribution, cm.uuid AS cost_model_map_id, p.uuid AS provider_id,
    json_extract_string(p.credentials, '$.cluster_id') AS cluster_id
  FROM (SELECT *, unnest(provider_uuids) AS pu FROM cm) cm JOIN providers p ON p.uuid = cm.pu
  WHERE p.credentials IS NOT NULL) SELECT * FROM cma
