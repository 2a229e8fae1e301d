-- The 10 sellers with the most revenue from valid orders.
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT * FROM p WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
j AS (
  SELECT l.seller_id, s.seller_state, s.seller_city, v.order_id, l.price,
         CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2)) AS rev
  FROM v JOIN b ON v.customer_id = b.customer_id JOIN l ON l.order_id = v.order_id
  JOIN sellers s ON s.seller_id = l.seller_id
)
SELECT seller_id, seller_state, seller_city,
       COUNT(DISTINCT order_id) AS total_orders,
       CAST(ROUND(SUM(rev), 2) AS DOUBLE) AS total_revenue,
       CAST(ROUND(AVG(CAST(price AS DECIMAL(18, 2))), 2) AS DOUBLE) AS avg_price_per_item
FROM j GROUP BY seller_id, seller_state, seller_city
ORDER BY SUM(rev) DESC NULLS LAST, seller_id ASC
LIMIT 10
