-- Monthly revenue, its three-month moving average and whether that grows.
WITH months AS (
  SELECT date_format(read_time(order_purchase_timestamp), 'yyyy-MM') AS month, SUM(revenue) AS revenue
  FROM order_sales
  WHERE read_time(order_purchase_timestamp) IS NOT NULL
  GROUP BY month
),
averages AS (
  SELECT month, revenue, ROUND(AVG(revenue) OVER (ORDER BY month ROWS 2 PRECEDING), 2) AS average
  FROM months
),
pairs AS (SELECT *, LAG(average) OVER (ORDER BY month) AS previous FROM averages)
SELECT month, CAST(revenue AS DOUBLE) AS revenue, CAST(average AS DOUBLE) AS revenue_3mo_avg,
       CAST(previous AS DOUBLE) AS prev_3mo_avg, IF(average > previous, 'Growing', 'Declining') AS growth_trend
FROM pairs
