SELECT DISTINCT customer_id, substr(email, strpos(email, '@') + 1) AS domain
FROM users WHERE customer_id IS NOT NULL AND strpos(email, '@') > 0
  AND substr(email, strpos(email, '@') + 1) <> 'house.example'
