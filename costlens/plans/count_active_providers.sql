WITH pc AS (
  SELECT p.*, c.account_id AS c_account_id, c.org_id AS c_org_id
  FROM providers p JOIN customers c ON p.customer_id = c.id
), latest AS (
  SELECT provider_id, max(id) AS id FROM manifests GROUP BY provider_id
), latest_m AS (
  SELECT m.provider_id, m.completed_datetime FROM manifests m JOIN latest l USING (provider_id, id)
)
SELECT 1::BIGINT AS count, COALESCE(pc.c_account_id, 'unknown') AS account_id, pc.type AS source_type, pc.c_org_id AS org_id
FROM pc JOIN latest_m m ON m.provider_id = pc.uuid
WHERE m.completed_datetime >= TIMESTAMPTZ '2024-01-28 12:00:00+00' AND EXISTS (SELECT 1 FROM sources s WHERE s.provider_uuid = pc.uuid)
