SELECT provider_id, id, creation_datetime, completed_datetime FROM (
  SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY id DESC) AS rn FROM manifests) WHERE rn = 1
