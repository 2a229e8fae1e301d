-- Monthly revenue of valid orders with buyer and lines, and its running total.
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
l AS (SELECT DISTINCT * FROM order_lines),
v AS (
  SELECT *, try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS ts
  FROM p WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
),
months AS (
  SELECT strftime(v.ts, '%Y-%m') AS month,
         SUM(CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2))) AS revenue
  FROM v JOIN b ON v.customer_id = b.customer_id JOIN l ON l.order_id = v.order_id
  WHERE v.ts IS NOT NULL
  GROUP BY 1
)
SELECT month, CAST(revenue AS DOUBLE) AS monthly_revenue,
       CAST(SUM(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS running_total_revenue
FROM months
