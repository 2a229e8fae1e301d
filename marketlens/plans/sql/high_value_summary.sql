-- Customers at or above the spend at nearest-rank position floor(0.8 n) + 1, and their share.
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT * FROM p WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
j AS (
  SELECT b.customer_unique_id, CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2)) AS rev
  FROM v JOIN b ON v.customer_id = b.customer_id JOIN l ON l.order_id = v.order_id
),
spend AS (SELECT customer_unique_id, SUM(rev) AS total_spent FROM j GROUP BY 1),
ordered AS (
  SELECT total_spent, ROW_NUMBER() OVER (ORDER BY total_spent ASC NULLS FIRST, customer_unique_id) AS pos FROM spend
),
thr AS (SELECT o.total_spent AS t FROM ordered o WHERE o.pos = (SELECT floor(0.8 * COUNT(*)) + 1 FROM spend)),
hv AS (SELECT s.total_spent FROM spend s, thr WHERE s.total_spent >= thr.t)
SELECT COUNT(*) AS high_value_customer_count,
       (SELECT CAST(t AS DOUBLE) FROM thr) AS min_spend_threshold,
       CAST(ROUND(AVG(total_spent), 2) AS DOUBLE) AS avg_spend,
       CAST(SUM(total_spent) AS DOUBLE) AS total_hv_revenue,
       CAST(ROUND(CAST(100 * SUM(total_spent) AS DECIMAL(38, 10)) / (SELECT SUM(rev) FROM j), 2) AS DOUBLE)
         AS pct_of_total_revenue
FROM hv
