WITH daily AS (
    SELECT tenant, usage_start, sum(cost::DOUBLE / exchange_rate::DOUBLE) AS cost
    FROM cloud_costs JOIN exchange_rates ON currency_type = lower(currency)
    WHERE cost IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT a.tenant, a.usage_start, a.cost, median(b.cost) AS usual_cost, list(b.cost) AS earlier
    FROM daily a JOIN daily b ON a.tenant = b.tenant AND b.usage_start BETWEEN a.usage_start - 28 AND a.usage_start - 1
    GROUP BY ALL HAVING count(*) >= 7
), judged AS (
    SELECT *, list_median(list_transform(earlier, lambda x: abs(x - usual_cost))) AS spread FROM usual
)
SELECT tenant, usage_start, cost, usual_cost, spread FROM judged
WHERE spread > 0 AND abs(cost - usual_cost) > 5 * spread
