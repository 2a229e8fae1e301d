-- The latest twelve months with sales: orders, revenue, running total, three-month average and trend.
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
l AS (SELECT DISTINCT * FROM order_lines),
months AS (
  SELECT strftime(try_strptime(p.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS order_month,
         COUNT(DISTINCT p.order_id) AS total_orders,
         SUM(CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2))) AS revenue
  FROM p JOIN b USING (customer_id) JOIN l USING (order_id)
  WHERE p.order_status NOT IN ('canceled', 'unavailable')
  GROUP BY 1
),
averaged AS (
  SELECT *, SUM(revenue) OVER (ORDER BY order_month) AS running,
         ROUND(AVG(revenue) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 2) AS average
  FROM months WHERE order_month IS NOT NULL
)
SELECT order_month, total_orders, CAST(revenue AS DOUBLE) AS monthly_revenue, CAST(running AS DOUBLE) AS running_total_revenue,
       CAST(average AS DOUBLE) AS revenue_3mo_avg,
       CASE WHEN average > LAG(average) OVER (ORDER BY order_month) THEN 'Growing' ELSE 'Declining' END AS growth_trend
FROM averaged
ORDER BY order_month DESC
LIMIT 12
