-- Orders, customers and revenue per macro-region of the buyer's state.
SELECT macro_region(customer_state) AS region,
       COUNT(*) AS total_orders,
       COUNT(DISTINCT customer_unique_id) AS unique_customers,
       CAST(SUM(revenue) AS DOUBLE) AS total_revenue,
       CAST(ROUND(SUM(price) / SUM(priced_items), 2) AS DOUBLE) AS avg_item_price
FROM order_sales
GROUP BY region
