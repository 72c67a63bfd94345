WITH ext AS (
  SELECT c.id, COALESCE(c.account_id, 'unknown') AS account_id, c.org_id, c.schema_name,
         list_sort(list(DISTINCT d.domain)) AS domain
  FROM customers c
  JOIN (SELECT customer_id,
               CASE WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) END AS domain
        FROM users) d ON d.customer_id = c.id
  WHERE c.org_id IS NOT NULL AND c.org_id NOT IN ('11000004', '11000007')
    AND d.domain IS NOT NULL AND d.domain <> 'house.example'
  GROUP BY c.id, c.account_id, c.org_id, c.schema_name
), nm AS (
  SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY creation_datetime DESC NULLS FIRST, id DESC) AS rn
  FROM manifests)
SELECT e.account_id, p.uuid, p.type, COALESCE(nm.completed_datetime >= TIMESTAMPTZ '2024-01-28 12:00:00+00', false) AS is_active,
  p.setup_complete, p.created_timestamp, COALESCE(p.data_updated_timestamp, p.created_timestamp) AS data_updated_timestamp,
  nm.assembly_id, nm.cluster_id, nm.operator_airgapped, nm.operator_version, e.org_id
FROM providers p JOIN ext e ON p.customer_id = e.id JOIN sources s ON s.provider_uuid = p.uuid
LEFT JOIN nm ON nm.provider_id = p.uuid AND nm.rn = 1
