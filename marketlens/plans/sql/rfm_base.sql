-- Recency, frequency and monetary value per customer over valid timed orders.
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
l AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT *, try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS ts FROM p),
snap AS (SELECT MAX(ts) AS s FROM o),
j AS (
  SELECT b.customer_unique_id, o.order_id, o.ts,
         CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2)) AS rev
  FROM o JOIN b ON o.customer_id = b.customer_id JOIN l ON l.order_id = o.order_id
  WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable') AND o.ts IS NOT NULL
)
SELECT customer_unique_id,
       CAST(trunc(epoch_us((SELECT s FROM snap) - MAX(ts)) / 86400000000.0) AS INTEGER) AS recency,
       COUNT(DISTINCT order_id) AS frequency,
       CAST(ROUND(SUM(rev), 2) AS DOUBLE) AS monetary
FROM j GROUP BY customer_unique_id
