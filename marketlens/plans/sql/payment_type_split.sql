-- Rows, revenue and orders per payment type (the type of each order's lowest payment sequence).
WITH p AS (SELECT DISTINCT * FROM purchases),
l AS (SELECT DISTINCT * FROM order_lines),
pay AS (SELECT DISTINCT * FROM payments),
first_pay AS (SELECT order_id, arg_min(payment_type, payment_sequential) AS payment_type FROM pay GROUP BY order_id),
f AS (
  SELECT l.order_id, fp.payment_type,
         CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2)) AS total_item_value
  FROM l JOIN p ON l.order_id = p.order_id LEFT JOIN first_pay fp ON fp.order_id = l.order_id
)
SELECT payment_type, COUNT(*) AS rows, CAST(SUM(total_item_value) AS DOUBLE) AS revenue,
       COUNT(DISTINCT order_id) AS orders
FROM f GROUP BY payment_type
