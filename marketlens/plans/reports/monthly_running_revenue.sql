-- Monthly revenue and its running total.
WITH months AS (
  SELECT date_format(read_time(order_purchase_timestamp), 'yyyy-MM') AS month, SUM(revenue) AS revenue
  FROM order_sales
  WHERE read_time(order_purchase_timestamp) IS NOT NULL
  GROUP BY month
)
SELECT month, CAST(revenue AS DOUBLE) AS monthly_revenue,
       CAST(SUM(revenue) OVER (ORDER BY month) AS DOUBLE) AS running_total_revenue
FROM months
