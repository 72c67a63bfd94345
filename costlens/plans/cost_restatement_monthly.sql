WITH rated AS (
  SELECT c.tenant, strftime(c.usage_start, '%Y-%m') AS month, CAST(c.cost AS DOUBLE) AS cost,
         CAST(h.exchange_rate AS DOUBLE) AS daily, CAST(r.exchange_rate AS DOUBLE) AS today
  FROM (SELECT *, lower(currency) AS code FROM cloud_costs WHERE cost IS NOT NULL) c
  ASOF LEFT JOIN exchange_rate_history h ON c.code = h.currency_type AND c.usage_start >= h.effective_date
  LEFT JOIN exchange_rates r ON r.currency_type = c.code
)
SELECT tenant, month, sum(CASE WHEN today IS NOT NULL THEN cost / daily END) AS cost_at_daily_rates,
       sum(CASE WHEN daily IS NOT NULL THEN cost / today END) AS cost_at_current_rates,
       count(*) FILTER (WHERE daily IS NULL OR today IS NULL) AS unconverted_lines
FROM rated GROUP BY ALL
