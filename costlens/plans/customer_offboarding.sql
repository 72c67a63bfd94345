WITH leavers AS (SELECT * FROM customers WHERE org_id IN ('11000004', '11000007')),
tenants AS (
    SELECT schema_name FROM leavers
    WHERE schema_name NOT IN (SELECT schema_name FROM customers WHERE org_id IS NULL OR org_id NOT IN ('11000004', '11000007'))
), owned AS (SELECT uuid FROM providers WHERE customer_id IN (SELECT id FROM leavers)),
marked AS (
    SELECT 'customers' AS table_name, org_id IN ('11000004', '11000007') AS leaves FROM customers
    UNION ALL SELECT 'users', customer_id IN (SELECT id FROM leavers) FROM users
    UNION ALL SELECT 'customer_notes', customer_id IN (SELECT id FROM leavers) FROM customer_notes
    UNION ALL SELECT 'providers', customer_id IN (SELECT id FROM leavers) FROM providers
    UNION ALL SELECT 'sources', org_id IN ('11000004', '11000007') OR provider_uuid IN (FROM owned) FROM sources
    UNION ALL SELECT 'manifests', provider_id IN (FROM owned) FROM manifests
    UNION ALL SELECT 'cloud_costs', tenant IN (FROM tenants) OR source_uuid IN (FROM owned) FROM cloud_costs
    UNION ALL SELECT 'ocp_usage', tenant IN (FROM tenants) OR source_uuid IN (FROM owned) FROM ocp_usage
    UNION ALL SELECT 'report_periods', tenant IN (FROM tenants) OR provider_id IN (FROM owned) FROM report_periods
    UNION ALL SELECT 'cost_models', tenant IN (FROM tenants) FROM cost_models
    UNION ALL SELECT 'cluster_inventory', tenant IN (FROM tenants) FROM cluster_inventory
    UNION ALL SELECT 'tag_summaries', tenant IN (FROM tenants) FROM tag_summaries
)
SELECT table_name, count(*) FILTER (coalesce(leaves, false)) AS removed_rows, count(*) FILTER (NOT coalesce(leaves, false)) AS kept_rows
FROM marked GROUP BY table_name
