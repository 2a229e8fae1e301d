-- Days between each customer's consecutive orders, any status.
WITH orders AS (
  SELECT customer_unique_id, order_id, read_time(order_purchase_timestamp) AS order_date
  FROM buyer_orders
),
pairs AS (
  SELECT *, LAG(order_date) OVER (PARTITION BY customer_unique_id ORDER BY order_date, order_id) AS prev_order_date
  FROM orders
  WHERE order_date IS NOT NULL
)
SELECT customer_unique_id, order_id, order_date, prev_order_date,
       CAST(ROUND(timestampdiff(SECOND, prev_order_date, order_date) / 86400) AS BIGINT) AS days_since_prev_order
FROM pairs
WHERE prev_order_date IS NOT NULL
