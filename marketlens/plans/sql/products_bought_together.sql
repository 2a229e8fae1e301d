-- Product pairs of valid orders with their lift.
WITH b AS (
  SELECT DISTINCT order_id, product_id FROM order_lines
  WHERE order_id IN (SELECT order_id FROM purchases WHERE order_status NOT IN ('canceled', 'unavailable'))
),
n AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY 1),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, c.orders AS orders_b,
       orders_together * (SELECT COUNT(DISTINCT order_id) FROM b) / (a.orders * c.orders) AS lift
FROM pairs JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b
