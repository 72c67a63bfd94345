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
) SELECT id, account_id, org_id, schema_name, domain FROM ext
