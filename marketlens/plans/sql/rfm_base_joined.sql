-- Recency (floored days), frequency and monetary per customer over all joined orders.
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
l AS (SELECT DISTINCT * FROM order_lines),
j AS (
  SELECT b.customer_unique_id, p.order_id, try_strptime(p.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS ts,
         CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2)) AS rev
  FROM p JOIN b ON p.customer_id = b.customer_id JOIN l ON l.order_id = p.order_id
),
t AS (SELECT * FROM j WHERE ts IS NOT NULL),
snap AS (SELECT MAX(ts) AS s FROM t)
SELECT customer_unique_id,
       CAST(floor(epoch_us((SELECT s FROM snap) - MAX(ts)) / 86400000000.0) AS INTEGER) AS recency,
       COUNT(DISTINCT order_id) AS frequency,
       CAST(SUM(rev) AS DOUBLE) AS monetary
FROM t GROUP BY customer_unique_id
