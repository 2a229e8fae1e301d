-- The month of each customer's first valid order.
SELECT customer_unique_id, strftime(MIN(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')), '%Y-%m') AS cohort_month
FROM purchases JOIN buyers USING (customer_id)
WHERE order_status NOT IN ('canceled', 'unavailable') AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1
