SELECT COALESCE(account_id, 'unknown') AS account_id, source_id, name, source_uuid, provider_uuid,
  source_type, status, org_id FROM sources WHERE (provider_uuid IS NULL OR provider_uuid = '' OR org_id IS NULL OR org_id = '' OR source_type IS NULL OR source_type = '')
