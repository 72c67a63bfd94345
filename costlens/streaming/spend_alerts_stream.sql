WITH daily AS (
    SELECT tenant, usage_start, date_trunc('month', usage_start)::DATE AS month, sum(cost::DOUBLE / exchange_rate::DOUBLE) AS cost
    FROM cloud_costs JOIN exchange_rates ON currency_type = lower(currency)
    WHERE cost IS NOT NULL
    GROUP BY ALL
), months AS (SELECT tenant, month, sum(cost) AS total FROM daily GROUP BY ALL),
running AS (SELECT *, sum(cost) OVER (PARTITION BY tenant, month ORDER BY usage_start) AS to_date FROM daily)
SELECT r.tenant, strftime(r.month, '%Y-%m') AS month, min(usage_start) AS alert_date,
       arg_min(to_date, usage_start) AS cost_to_date, any_value(total) AS previous_cost
FROM running r JOIN months m ON r.tenant = m.tenant AND m.month = r.month - INTERVAL 1 MONTH
WHERE total > 0 AND to_date > total
GROUP BY r.tenant, r.month
