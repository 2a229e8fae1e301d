-- Orders whose payments don't add up to the value of their lines.
WITH l AS (
  SELECT order_id, SUM(CAST(price AS DECIMAL(18, 2)) + CAST(freight_value AS DECIMAL(18, 2))) AS owed
  FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1
),
m AS (SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18, 2))) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
o AS (
  SELECT order_id, COALESCE(owed, 0) AS owed, COALESCE(paid, 0) AS paid
  FROM (SELECT DISTINCT order_id FROM purchases) LEFT JOIN l USING (order_id) LEFT JOIN m USING (order_id)
)
SELECT order_id, CAST(owed AS DOUBLE) AS order_value, CAST(paid AS DOUBLE) AS paid_value, CAST(paid - owed AS DOUBLE) AS difference
FROM o WHERE owed <> paid
