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
)
SELECT count(DISTINCT p.uuid) AS count, e.account_id, e.domain, p.type, p.setup_complete,
  count(DISTINCT p.uuid) FILTER (WHERE p.type = 'OCP' AND p.setup_complete) AS ocp_setup_complete_count,
  count(DISTINCT p.uuid) FILTER (WHERE p.type = 'AWS' AND p.setup_complete) AS aws_setup_complete_count,
  count(DISTINCT p.uuid) FILTER (WHERE p.type = 'Azure' AND p.setup_complete) AS azure_setup_complete_count,
  count(DISTINCT p.uuid) FILTER (WHERE p.type = 'GCP' AND p.setup_complete) AS gcp_setup_complete_count,
  e.org_id
FROM providers p JOIN ext e ON p.customer_id = e.id
GROUP BY e.account_id, e.org_id, e.domain, p.type, p.setup_complete
