-- Orders and revenue per purchase month.
SELECT date_format(read_time(order_purchase_timestamp), 'yyyy-MM') AS order_month,
       COUNT(*) AS total_orders,
       CAST(SUM(revenue) AS DOUBLE) AS monthly_revenue
FROM order_sales
WHERE read_time(order_purchase_timestamp) IS NOT NULL
GROUP BY order_month
