WITH g AS (
  SELECT provider_id, operator_airgapped AS operator_airgapped, operator_version, cluster_id, creation_datetime, max(assembly_id) AS assembly_id
  FROM manifests GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY creation_datetime DESC NULLS FIRST,
        assembly_id DESC, operator_airgapped DESC, operator_version DESC, cluster_id DESC) AS rn FROM g)
SELECT count(*) AS count, r.assembly_id, r.operator_airgapped, r.operator_version, r.cluster_id, COALESCE(c.account_id, 'unknown') AS account_id,
       p.type AS source_type, c.org_id
FROM r JOIN providers p ON p.uuid = r.provider_id JOIN customers c ON c.id = p.customer_id
WHERE r.rn = 1 AND r.operator_airgapped
GROUP BY c.account_id, c.org_id, r.assembly_id, r.operator_airgapped, r.operator_version, r.cluster_id, p.type
