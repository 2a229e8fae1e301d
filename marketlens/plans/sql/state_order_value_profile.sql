-- Order value statistics per buyer state as stored.
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT * FROM p WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
per AS (
  SELECT v.order_id, b.customer_state,
         SUM(CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2))) AS value
  FROM v JOIN b ON v.customer_id = b.customer_id JOIN l ON l.order_id = v.order_id
  GROUP BY v.order_id, b.customer_state
)
SELECT customer_state,
       CAST(ROUND(AVG(value), 2) AS DOUBLE) AS state_avg_order_value,
       CAST(MIN(value) AS DOUBLE) AS min_order_value,
       CAST(MAX(value) AS DOUBLE) AS max_order_value,
       COUNT(*) AS order_count
FROM per GROUP BY customer_state
