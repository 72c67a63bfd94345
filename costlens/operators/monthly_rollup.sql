SELECT tenant, cluster_id, strftime(usage_start, '%Y-%m') AS month,
  CAST(sum(cost_model_cpu_cost) AS DECIMAL(38,9)) AS cpu_cost, max(node_capacity_cpu_cores) AS peak_node_cores
FROM ocp_usage GROUP BY ALL
