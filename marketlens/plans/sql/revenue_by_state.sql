-- Revenue and orders per buyer state over the order-line reporting rows.
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
l AS (SELECT DISTINCT * FROM order_lines),
f AS (
  SELECT l.order_id, b.customer_state,
         CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2)) AS total_item_value
  FROM l JOIN p ON l.order_id = p.order_id LEFT JOIN b ON p.customer_id = b.customer_id
)
SELECT customer_state, CAST(SUM(total_item_value) AS DOUBLE) AS revenue, COUNT(DISTINCT order_id) AS orders
FROM f GROUP BY customer_state
