-- Headline totals over valid orders; every line counts its order's value.
SELECT COUNT(*) AS total_orders,
       CAST(SUM(revenue) AS DOUBLE) AS total_revenue,
       CAST(ROUND(SUM(revenue * items) / SUM(items) FILTER (WHERE revenue IS NOT NULL), 2) AS DOUBLE) AS avg_order_value,
       COUNT(DISTINCT customer_unique_id) AS unique_customers
FROM order_sales
