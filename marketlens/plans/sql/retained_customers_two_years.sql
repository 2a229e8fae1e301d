-- Customers with valid timed orders in both 2017 and 2018, and their value over all valid orders.
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
l AS (SELECT DISTINCT * FROM order_lines),
v AS (
  SELECT p.*, b.customer_unique_id, try_strptime(p.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS ts
  FROM p JOIN b ON p.customer_id = b.customer_id
  WHERE p.order_status IS NOT NULL AND p.order_status NOT IN ('canceled', 'unavailable')
),
retained AS (
  SELECT customer_unique_id FROM v WHERE year(ts) = 2017
  INTERSECT
  SELECT customer_unique_id FROM v WHERE year(ts) = 2018
),
per AS (
  SELECT v.customer_unique_id,
         SUM(CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2))) AS spend,
         COUNT(DISTINCT v.order_id) AS orders
  FROM v JOIN l ON l.order_id = v.order_id
  WHERE v.customer_unique_id IN (SELECT customer_unique_id FROM retained)
  GROUP BY 1
)
SELECT COUNT(*) AS retained_customer_count,
       CAST(ROUND(AVG(spend), 2) AS DOUBLE) AS avg_lifetime_value,
       CAST(ROUND(AVG(orders), 2) AS DOUBLE) AS avg_orders_per_retained_customer,
       CAST(SUM(spend) AS DOUBLE) AS total_revenue_from_retained
FROM per
