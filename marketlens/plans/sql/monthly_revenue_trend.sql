-- Orders and revenue per purchase month over valid orders with a readable purchase time.
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
l AS (SELECT DISTINCT * FROM order_lines),
v AS (
  SELECT *, try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS ts
  FROM p WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
)
SELECT strftime(v.ts, '%Y-%m') AS order_month,
       COUNT(DISTINCT v.order_id) AS total_orders,
       CAST(ROUND(SUM(CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2))), 2) AS DOUBLE)
         AS monthly_revenue
FROM v JOIN b ON v.customer_id = b.customer_id JOIN l ON l.order_id = v.order_id
WHERE v.ts IS NOT NULL
GROUP BY 1
