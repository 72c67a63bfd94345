WITH latest AS (SELECT provider_id, max(id) AS id FROM manifests GROUP BY provider_id),
lm AS (SELECT m.provider_id, m.id, m.completed_datetime FROM manifests m JOIN latest USING (provider_id, id)),
sc AS (SELECT provider_uuid, count(*) AS n FROM sources GROUP BY provider_uuid)
SELECT p.uuid, p.customer_id, p.type, COALESCE(sc.n, 0) AS source_count, COALESCE(sc.n, 0) = 0 AS is_orphaned,
  lm.id AS latest_manifest_id, lm.completed_datetime AS latest_completed,
  COALESCE(lm.completed_datetime >= TIMESTAMPTZ '2024-01-28 12:00:00+00', false) AS is_active,
  COALESCE(lm.completed_datetime <= TIMESTAMPTZ '2024-01-28 12:00:00+00', false) AS is_stale,
  p.credentials IS NOT NULL AS has_credentials
FROM providers p LEFT JOIN sc ON sc.provider_uuid = p.uuid LEFT JOIN lm ON lm.provider_id = p.uuid
WHERE p.customer_id IN (SELECT id FROM customers)
