-- Customers with valid orders in both 2017 and 2018, and their value over all valid orders.
WITH retained AS (
  SELECT customer_unique_id
  FROM buyer_orders
  WHERE is_sale(order_status) AND YEAR(read_time(order_purchase_timestamp)) IN (2017, 2018)
  GROUP BY customer_unique_id
  HAVING MIN(YEAR(read_time(order_purchase_timestamp))) < MAX(YEAR(read_time(order_purchase_timestamp)))
),
totals AS (
  SELECT customer_unique_id, SUM(revenue) AS spent, COUNT(*) AS orders
  FROM order_sales JOIN retained USING (customer_unique_id)
  GROUP BY customer_unique_id
)
SELECT COUNT(*) AS retained_customer_count, CAST(ROUND(AVG(spent), 2) AS DOUBLE) AS avg_lifetime_value,
       ROUND(AVG(orders), 2) AS avg_orders_per_retained_customer, CAST(SUM(spent) AS DOUBLE) AS total_revenue_from_retained
FROM totals
