WITH pc AS (SELECT tenant, usage_start, currency, sum(cost) AS cost FROM cloud_costs GROUP BY ALL)
SELECT tenant, usage_start, sum(CAST(cost AS DOUBLE) / CAST(r.exchange_rate AS DOUBLE)) AS cost_base
FROM pc JOIN exchange_rates r ON r.currency_type = lower(pc.currency) GROUP BY tenant, usage_start
