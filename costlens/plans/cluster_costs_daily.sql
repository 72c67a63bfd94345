WITH elig AS (
  SELECT DISTINCT schema_name AS tenant FROM customers
  WHERE tenant_id IS NOT NULL AND schema_provisioned
    AND (starts_with(schema_name, 'acct') OR starts_with(schema_name, 'org'))
    AND schema_name <> 'org11000006'
), cal AS (
  SELECT e.tenant, CAST(d AS DATE) AS date
  FROM elig e CROSS JOIN range(DATE '2023-11-01', DATE '2024-01-31', INTERVAL 1 DAY) t(d)
),
lines AS (SELECT * FROM ocp_usage WHERE tenant IN (SELECT tenant FROM elig)
          AND usage_start >= DATE '2023-11-01' AND usage_start < DATE '2024-02-01'),
raw_cur AS (SELECT tenant, usage_start AS date, raw_currency, sum(infrastructure_raw_cost) AS c FROM lines GROUP BY ALL),
raw AS (SELECT tenant, date, sum(c / CAST(r.exchange_rate AS DOUBLE)) AS raw FROM raw_cur
        JOIN exchange_rates r ON r.currency_type = lower(raw_currency) GROUP BY ALL),
cmap AS (SELECT DISTINCT tenant, uuid, currency, unnest(provider_uuids) AS source_uuid
         FROM (SELECT DISTINCT ON (tenant, uuid) * FROM cost_models)),
charged AS (
  SELECT l.tenant, l.usage_start AS date, l.cost_model_rate_type AS rt, m.currency,
    sum(cost_model_cpu_cost) AS cpu, sum(cost_model_memory_cost) AS mem, sum(cost_model_volume_cost) AS vol,
    sum(cost_model_cpu_cost + cost_model_memory_cost + cost_model_volume_cost) AS tot
  FROM lines l JOIN cmap m ON m.tenant = l.tenant AND m.source_uuid = l.source_uuid
  WHERE l.cost_model_rate_type IN ('Infrastructure', 'Supplementary') GROUP BY ALL),
conv AS (
  SELECT tenant, date, rt, sum(cpu / x) AS cpu, sum(mem / x) AS mem, sum(vol / x) AS vol, sum(tot / x) AS tot
  FROM (SELECT c.*, CAST(r.exchange_rate AS DOUBLE) AS x FROM charged c JOIN exchange_rates r ON r.currency_type = lower(c.currency))
  GROUP BY ALL),
inf AS (SELECT * FROM conv WHERE rt = 'Infrastructure'),
sup AS (SELECT * FROM conv WHERE rt = 'Supplementary'),
facts AS (
  SELECT tenant, date, raw.raw, inf.tot AS it, inf.cpu AS ic, inf.mem AS im, inf.vol AS iv,
         sup.tot AS st, sup.cpu AS sc, sup.mem AS sm, sup.vol AS sv
  FROM raw FULL JOIN inf USING (tenant, date) FULL JOIN sup USING (tenant, date))
SELECT cal.tenant AS schema, cal.date AS date,
  CAST(round(COALESCE(f.raw, 0), 2) AS DECIMAL(33,2)) AS total_infrastructure_raw_cost, CAST(round(f.it + f.st, 2) AS DECIMAL(33,2)) AS total_cost_model_costs,
  CAST(round(f.it, 2) AS DECIMAL(33,2)) AS infra_total_cost_model, CAST(round(f.ic, 2) AS DECIMAL(33,2)) AS infra_cost_model_cpu_cost,
  CAST(round(f.im, 2) AS DECIMAL(33,2)) AS infra_cost_model_memory_cost, CAST(round(f.iv, 2) AS DECIMAL(33,2)) AS infra_cost_model_volume_cost,
  CAST(round(f.st, 2) AS DECIMAL(33,2)) AS sup_total_cost_model, CAST(round(f.sc, 2) AS DECIMAL(33,2)) AS sup_cost_model_cpu_cost,
  CAST(round(f.sm, 2) AS DECIMAL(33,2)) AS sup_cost_model_memory_cost, CAST(round(f.sv, 2) AS DECIMAL(33,2)) AS sup_cost_model_volume_cost
FROM cal FULL JOIN facts f ON cal.tenant = f.tenant AND cal.date = f.date
