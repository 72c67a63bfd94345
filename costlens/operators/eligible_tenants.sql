WITH elig AS (
  SELECT DISTINCT schema_name AS tenant FROM customers
  WHERE tenant_id IS NOT NULL AND schema_provisioned
    AND (starts_with(schema_name, 'acct') OR starts_with(schema_name, 'org'))
) SELECT tenant FROM elig
