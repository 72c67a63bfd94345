WITH pc AS (
  SELECT p.*, c.account_id AS c_account_id, c.org_id AS c_org_id
  FROM providers p JOIN customers c ON p.customer_id = c.id
)
SELECT COALESCE(c_account_id, 'unknown') AS account_id, uuid, name, type, setup_complete, created_timestamp, data_updated_timestamp, customer_id, authentication_id, credentials, infrastructure_id, infrastructure_type, c_org_id AS org_id FROM pc
WHERE NOT EXISTS (SELECT 1 FROM sources s WHERE s.provider_uuid = pc.uuid)
