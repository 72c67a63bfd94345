WITH house AS (
  SELECT c.id, COALESCE(c.account_id, 'unknown') AS account_id, c.org_id
  FROM customers c
  WHERE EXISTS (SELECT 1 FROM users u WHERE u.customer_id = c.id AND strpos(u.email, '@') > 0
                AND substr(u.email, strpos(u.email, '@') + 1) = 'house.example')
) SELECT * FROM house
