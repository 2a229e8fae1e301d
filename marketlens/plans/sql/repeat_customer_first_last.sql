-- First and last purchase of customers with two or more orders, any status.
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
o AS (
  SELECT p.order_id, b.customer_unique_id, try_strptime(p.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS ts
  FROM p JOIN b ON p.customer_id = b.customer_id
)
SELECT customer_unique_id, MIN(ts) AS first_order_date, MAX(ts) AS last_order_date,
       COUNT(DISTINCT order_id) AS total_orders
FROM o WHERE ts IS NOT NULL
GROUP BY customer_unique_id
HAVING COUNT(DISTINCT order_id) >= 2
