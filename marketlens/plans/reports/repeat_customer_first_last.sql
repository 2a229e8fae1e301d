-- First and last purchase of customers with two or more orders, any status.
SELECT customer_unique_id, MIN(read_time(order_purchase_timestamp)) AS first_order_date,
       MAX(read_time(order_purchase_timestamp)) AS last_order_date, COUNT(DISTINCT order_id) AS total_orders
FROM buyer_orders
WHERE read_time(order_purchase_timestamp) IS NOT NULL
GROUP BY customer_unique_id
HAVING total_orders >= 2
