SELECT c.id AS customer_id, coalesce(c.account_id, 'unknown') AS account_id, c.org_id,
       (SELECT count(DISTINCT username) FROM users WHERE customer_id = c.id) AS user_count,
       (SELECT count(*) FROM providers WHERE customer_id = c.id AND type IN ('AWS', 'Azure', 'GCP')) AS cloud_accounts,
       (SELECT count(*) FROM providers WHERE customer_id = c.id AND type = 'OCP') AS clusters,
       (SELECT count(DISTINCT (cluster_id, resource_name)) FROM cluster_inventory
        WHERE tenant = c.schema_name AND resource_type = 'node') AS nodes,
       (SELECT max(completed_datetime) FROM manifests m JOIN providers p ON p.uuid = m.provider_id
        WHERE p.customer_id = c.id) AS last_upload,
       (SELECT sum(CAST(cost AS DOUBLE) / exchange_rate) FROM cloud_costs JOIN exchange_rates ON currency_type = lower(currency)
        WHERE tenant = c.schema_name AND usage_start BETWEEN '2023-12-01' AND '2023-12-31') AS cloud_cost,
       (SELECT sum(CAST(infrastructure_raw_cost AS DOUBLE) / exchange_rate) FROM ocp_usage
        JOIN exchange_rates ON currency_type = lower(raw_currency)
        WHERE tenant = c.schema_name AND usage_start BETWEEN '2023-12-01' AND '2023-12-31') AS cluster_cost
FROM customers c
WHERE org_id NOT IN ('11000004', '11000007') AND EXISTS (
  SELECT 1 FROM users WHERE customer_id = c.id AND instr(email, '@') > 0
    AND substr(email, instr(email, '@') + 1) <> 'house.example')
