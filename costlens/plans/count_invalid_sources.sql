SELECT count(DISTINCT source_id) AS count, COALESCE(account_id, 'unknown') AS account_id,
  COALESCE(NULLIF(source_type, ''), 'unknown') AS source_type, COALESCE(org_id, 'unknown') AS org_id
FROM sources WHERE (provider_uuid IS NULL OR provider_uuid = '' OR org_id IS NULL OR org_id = '' OR source_type IS NULL OR source_type = '') GROUP BY sources.account_id, sources.org_id, sources.source_type
