SELECT 'count_filtered_users' AS metric, MAP {'namespace': 'production'} AS labels, sum(v)::BIGINT AS value FROM (SELECT count AS v FROM (WITH ext AS (
  SELECT c.id, COALESCE(c.account_id, 'unknown') AS account_id, c.org_id, c.schema_name,
         list_sort(list(DISTINCT d.domain)) AS domain
  FROM customers c
  JOIN (SELECT customer_id,
               CASE WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) END AS domain
        FROM users) d ON d.customer_id = c.id
  WHERE c.org_id IS NOT NULL AND c.org_id NOT IN ('11000004', '11000007')
    AND d.domain IS NOT NULL AND d.domain <> 'house.example'
  GROUP BY c.id, c.account_id, c.org_id, c.schema_name
)
SELECT count(DISTINCT u.username) AS count FROM users u
WHERE u.customer_id IN (SELECT id FROM ext WHERE id IN (SELECT customer_id FROM providers WHERE customer_id IS NOT NULL))) r) x WHERE true
UNION ALL
SELECT 'count_filtered_users_by_domain' AS metric, MAP {'domain': l_domain, 'namespace': 'production'} AS labels, sum(v)::BIGINT AS value FROM (SELECT CAST(domain AS VARCHAR) AS l_domain, count AS v FROM (WITH ext AS (
  SELECT c.id, COALESCE(c.account_id, 'unknown') AS account_id, c.org_id, c.schema_name,
         list_sort(list(DISTINCT d.domain)) AS domain
  FROM customers c
  JOIN (SELECT customer_id,
               CASE WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) END AS domain
        FROM users) d ON d.customer_id = c.id
  WHERE c.org_id IS NOT NULL AND c.org_id NOT IN ('11000004', '11000007')
    AND d.domain IS NOT NULL AND d.domain <> 'house.example'
  GROUP BY c.id, c.account_id, c.org_id, c.schema_name
), d AS (SELECT id, unnest(domain) AS domain FROM ext)
SELECT count(DISTINCT u.username) AS count, d.domain FROM d JOIN users u ON u.customer_id = d.id GROUP BY d.domain) r) x WHERE l_domain IS NOT NULL GROUP BY l_domain
UNION ALL
SELECT 'count_filtered_accounts' AS metric, MAP {'namespace': 'production'} AS labels, sum(v)::BIGINT AS value FROM (SELECT count AS v FROM (WITH ext AS (
  SELECT c.id, COALESCE(c.account_id, 'unknown') AS account_id, c.org_id, c.schema_name,
         list_sort(list(DISTINCT d.domain)) AS domain
  FROM customers c
  JOIN (SELECT customer_id,
               CASE WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) END AS domain
        FROM users) d ON d.customer_id = c.id
  WHERE c.org_id IS NOT NULL AND c.org_id NOT IN ('11000004', '11000007')
    AND d.domain IS NOT NULL AND d.domain <> 'house.example'
  GROUP BY c.id, c.account_id, c.org_id, c.schema_name
) SELECT count(DISTINCT org_id) AS count FROM ext) r) x WHERE true
UNION ALL
SELECT 'count_providers_by_filtered_account' AS metric, MAP {'domain': l_domain, 'account_id': l_account_id, 'org_id': l_org_id, 'namespace': 'production'} AS labels, sum(v)::BIGINT AS value FROM (SELECT CAST(to_json(domain) AS VARCHAR) AS l_domain, CAST(account_id AS VARCHAR) AS l_account_id, CAST(org_id AS VARCHAR) AS l_org_id, count AS v FROM (WITH ext AS (
  SELECT c.id, COALESCE(c.account_id, 'unknown') AS account_id, c.org_id, c.schema_name,
         list_sort(list(DISTINCT d.domain)) AS domain
  FROM customers c
  JOIN (SELECT customer_id,
               CASE WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) END AS domain
        FROM users) d ON d.customer_id = c.id
  WHERE c.org_id IS NOT NULL AND c.org_id NOT IN ('11000004', '11000007')
    AND d.domain IS NOT NULL AND d.domain <> 'house.example'
  GROUP BY c.id, c.account_id, c.org_id, c.schema_name
)
SELECT count(DISTINCT p.uuid) AS count, e.account_id, e.domain, e.org_id
FROM providers p JOIN ext e ON p.customer_id = e.id GROUP BY e.account_id, e.domain, e.org_id) r) x WHERE l_domain IS NOT NULL AND l_account_id IS NOT NULL AND l_org_id IS NOT NULL GROUP BY l_domain, l_account_id, l_org_id
UNION ALL
SELECT 'count_providers_by_setup_state' AS metric, MAP {'setup_complete': l_setup_complete, 'namespace': 'production'} AS labels, sum(v)::BIGINT AS value FROM (SELECT CASE WHEN setup_complete THEN 'true' WHEN NOT setup_complete THEN 'false' END AS l_setup_complete, count AS v FROM (WITH ext AS (
  SELECT c.id, COALESCE(c.account_id, 'unknown') AS account_id, c.org_id, c.schema_name,
         list_sort(list(DISTINCT d.domain)) AS domain
  FROM customers c
  JOIN (SELECT customer_id,
               CASE WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) END AS domain
        FROM users) d ON d.customer_id = c.id
  WHERE c.org_id IS NOT NULL AND c.org_id NOT IN ('11000004', '11000007')
    AND d.domain IS NOT NULL AND d.domain <> 'house.example'
  GROUP BY c.id, c.account_id, c.org_id, c.schema_name
)
SELECT count(DISTINCT uuid) AS count, setup_complete FROM providers
WHERE customer_id IN (SELECT id FROM ext) GROUP BY setup_complete) r) x WHERE l_setup_complete IS NOT NULL GROUP BY l_setup_complete
UNION ALL
SELECT 'count_providers_by_setup_state_and_filtered_account' AS metric, MAP {'domain': l_domain, 'account_id': l_account_id, 'org_id': l_org_id, 'type': l_type, 'setup_complete': l_setup_complete, 'namespace': 'production'} AS labels, sum(v)::BIGINT AS value FROM (SELECT CAST(to_json(domain) AS VARCHAR) AS l_domain, CAST(account_id AS VARCHAR) AS l_account_id, CAST(org_id AS VARCHAR) AS l_org_id, CAST(type AS VARCHAR) AS l_type, CASE WHEN setup_complete THEN 'true' WHEN NOT setup_complete THEN 'false' END AS l_setup_complete, count AS v FROM (WITH ext AS (
  SELECT c.id, COALESCE(c.account_id, 'unknown') AS account_id, c.org_id, c.schema_name,
         list_sort(list(DISTINCT d.domain)) AS domain
  FROM customers c
  JOIN (SELECT customer_id,
               CASE WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) END AS domain
        FROM users) d ON d.customer_id = c.id
  WHERE c.org_id IS NOT NULL AND c.org_id NOT IN ('11000004', '11000007')
    AND d.domain IS NOT NULL AND d.domain <> 'house.example'
  GROUP BY c.id, c.account_id, c.org_id, c.schema_name
)
SELECT count(DISTINCT p.uuid) AS count, e.account_id, e.domain, p.type, p.setup_complete,
  count(DISTINCT p.uuid) FILTER (WHERE p.type = 'OCP' AND p.setup_complete) AS ocp_setup_complete_count,
  count(DISTINCT p.uuid) FILTER (WHERE p.type = 'AWS' AND p.setup_complete) AS aws_setup_complete_count,
  count(DISTINCT p.uuid) FILTER (WHERE p.type = 'Azure' AND p.setup_complete) AS azure_setup_complete_count,
  count(DISTINCT p.uuid) FILTER (WHERE p.type = 'GCP' AND p.setup_complete) AS gcp_setup_complete_count,
  e.org_id
FROM providers p JOIN ext e ON p.customer_id = e.id
GROUP BY e.account_id, e.org_id, e.domain, p.type, p.setup_complete) r) x WHERE l_domain IS NOT NULL AND l_account_id IS NOT NULL AND l_org_id IS NOT NULL AND l_type IS NOT NULL AND l_setup_complete IS NOT NULL GROUP BY l_domain, l_account_id, l_org_id, l_type, l_setup_complete
UNION ALL
SELECT 'count_invalid_sources' AS metric, MAP {'account_id': l_account_id, 'org_id': l_org_id, 'source_type': l_source_type, 'namespace': 'production'} AS labels, sum(v)::BIGINT AS value FROM (SELECT CAST(account_id AS VARCHAR) AS l_account_id, CAST(org_id AS VARCHAR) AS l_org_id, CAST(source_type AS VARCHAR) AS l_source_type, count AS v FROM (SELECT count(DISTINCT source_id) AS count, COALESCE(account_id, 'unknown') AS account_id,
  COALESCE(NULLIF(source_type, ''), 'unknown') AS source_type, COALESCE(org_id, 'unknown') AS org_id
FROM sources WHERE (provider_uuid IS NULL OR provider_uuid = '' OR org_id IS NULL OR org_id = '' OR source_type IS NULL OR source_type = '') GROUP BY sources.account_id, sources.org_id, sources.source_type) r) x WHERE l_account_id IS NOT NULL AND l_org_id IS NOT NULL AND l_source_type IS NOT NULL GROUP BY l_account_id, l_org_id, l_source_type
UNION ALL
SELECT 'count_orphaned_providers' AS metric, MAP {'account_id': l_account_id, 'org_id': l_org_id, 'source_type': l_source_type, 'namespace': 'production'} AS labels, sum(v)::BIGINT AS value FROM (SELECT CAST(account_id AS VARCHAR) AS l_account_id, CAST(org_id AS VARCHAR) AS l_org_id, CAST(source_type AS VARCHAR) AS l_source_type, count AS v FROM (WITH pc AS (
  SELECT p.*, c.account_id AS c_account_id, c.org_id AS c_org_id
  FROM providers p JOIN customers c ON p.customer_id = c.id
)
SELECT count(DISTINCT uuid) AS count, COALESCE(c_account_id, 'unknown') AS account_id, type AS source_type, c_org_id AS org_id
FROM pc WHERE NOT EXISTS (SELECT 1 FROM sources s WHERE s.provider_uuid = pc.uuid)
GROUP BY c_account_id, c_org_id, type) r) x WHERE l_account_id IS NOT NULL AND l_org_id IS NOT NULL AND l_source_type IS NOT NULL GROUP BY l_account_id, l_org_id, l_source_type
UNION ALL
SELECT 'count_stale_providers' AS metric, MAP {'account_id': l_account_id, 'org_id': l_org_id, 'source_type': l_source_type, 'namespace': 'production'} AS labels, sum(v)::BIGINT AS value FROM (SELECT CAST(account_id AS VARCHAR) AS l_account_id, CAST(org_id AS VARCHAR) AS l_org_id, CAST(source_type AS VARCHAR) AS l_source_type, count AS v FROM (WITH pc AS (
  SELECT p.*, c.account_id AS c_account_id, c.org_id AS c_org_id
  FROM providers p JOIN customers c ON p.customer_id = c.id
), latest AS (
  SELECT provider_id, max(id) AS id FROM manifests GROUP BY provider_id
), latest_m AS (
  SELECT m.provider_id, m.completed_datetime FROM manifests m JOIN latest l USING (provider_id, id)
)
SELECT 1::BIGINT AS count, COALESCE(pc.c_account_id, 'unknown') AS account_id, pc.type AS source_type, pc.c_org_id AS org_id
FROM pc JOIN latest_m m ON m.provider_id = pc.uuid
WHERE m.completed_datetime <= TIMESTAMPTZ '2024-01-28 12:00:00+00' AND EXISTS (SELECT 1 FROM sources s WHERE s.provider_uuid = pc.uuid)) r) x WHERE l_account_id IS NOT NULL AND l_org_id IS NOT NULL AND l_source_type IS NOT NULL GROUP BY l_account_id, l_org_id, l_source_type
UNION ALL
SELECT 'count_active_providers' AS metric, MAP {'account_id': l_account_id, 'org_id': l_org_id, 'source_type': l_source_type, 'namespace': 'production'} AS labels, sum(v)::BIGINT AS value FROM (SELECT CAST(account_id AS VARCHAR) AS l_account_id, CAST(org_id AS VARCHAR) AS l_org_id, CAST(source_type AS VARCHAR) AS l_source_type, count AS v FROM (WITH pc AS (
  SELECT p.*, c.account_id AS c_account_id, c.org_id AS c_org_id
  FROM providers p JOIN customers c ON p.customer_id = c.id
), latest AS (
  SELECT provider_id, max(id) AS id FROM manifests GROUP BY provider_id
), latest_m AS (
  SELECT m.provider_id, m.completed_datetime FROM manifests m JOIN latest l USING (provider_id, id)
)
SELECT 1::BIGINT AS count, COALESCE(pc.c_account_id, 'unknown') AS account_id, pc.type AS source_type, pc.c_org_id AS org_id
FROM pc JOIN latest_m m ON m.provider_id = pc.uuid
WHERE m.completed_datetime >= TIMESTAMPTZ '2024-01-28 12:00:00+00' AND EXISTS (SELECT 1 FROM sources s WHERE s.provider_uuid = pc.uuid)) r) x WHERE l_account_id IS NOT NULL AND l_org_id IS NOT NULL AND l_source_type IS NOT NULL GROUP BY l_account_id, l_org_id, l_source_type
UNION ALL
SELECT 'count_incomplete_manifests' AS metric, MAP {'account_id': l_account_id, 'org_id': l_org_id, 'source_type': l_source_type, 'namespace': 'production'} AS labels, sum(v)::BIGINT AS value FROM (SELECT CAST(account_id AS VARCHAR) AS l_account_id, CAST(org_id AS VARCHAR) AS l_org_id, CAST(source_type AS VARCHAR) AS l_source_type, count AS v FROM (WITH pc AS (
  SELECT p.*, c.account_id AS c_account_id, c.org_id AS c_org_id
  FROM providers p JOIN customers c ON p.customer_id = c.id
), prog AS (
  SELECT m.*, len(list_filter(file_completed_datetimes, lambda x: x IS NOT NULL)) AS num_processed_files,
         len(file_completed_datetimes) AS num_total_files,
         list_max(list_filter(file_completed_datetimes, lambda x: x IS NOT NULL)) AS updated_datetime
  FROM manifests m WHERE len(file_completed_datetimes) > 0),
inc AS (
  SELECT prog.*, pc.customer_id AS p_customer_id, pc.type AS p_type, pc.c_account_id, pc.c_org_id,
         c.schema_name FROM prog JOIN pc ON prog.provider_id = pc.uuid JOIN customers c ON c.id = pc.customer_id
  WHERE prog.creation_datetime >= TIMESTAMPTZ '2024-01-29 00:00:00+00'
    AND num_processed_files < num_total_files
    AND updated_datetime < TIMESTAMPTZ '2024-01-30 11:50:00+00')
SELECT count(*) AS count, COALESCE(c_account_id, 'unknown') AS account_id, p_type AS source_type, c_org_id AS org_id
FROM inc GROUP BY c_account_id, c_org_id, p_type, creation_datetime) r) x WHERE l_account_id IS NOT NULL AND l_org_id IS NOT NULL AND l_source_type IS NOT NULL GROUP BY l_account_id, l_org_id, l_source_type
UNION ALL
SELECT 'count_empty_tenants' AS metric, MAP {'namespace': 'production'} AS labels, sum(v)::BIGINT AS value FROM (SELECT count AS v FROM (SELECT count(DISTINCT id) AS count FROM customers c
WHERE tenant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM providers p WHERE p.customer_id = c.id)) r) x WHERE true
