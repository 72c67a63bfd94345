SELECT * FROM cloud_costs WHERE usage_start >= DATE '2023-11-01' AND usage_start < DATE '2024-02-01'
