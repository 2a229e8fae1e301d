-- Headline totals over valid orders, written independently of the Spark plan.
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT * FROM p WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
j AS (
  SELECT v.order_id, b.customer_unique_id,
         CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2)) AS rev
  FROM v JOIN b ON v.customer_id = b.customer_id JOIN l ON l.order_id = v.order_id
),
per AS (SELECT order_id, SUM(rev) AS total FROM j GROUP BY order_id)
SELECT COUNT(DISTINCT j.order_id) AS total_orders,
       CAST(ROUND(SUM(j.rev), 2) AS DOUBLE) AS total_revenue,
       CAST(ROUND(AVG(per.total), 2) AS DOUBLE) AS avg_order_value,
       COUNT(DISTINCT j.customer_unique_id) AS unique_customers
FROM j JOIN per ON j.order_id = per.order_id
