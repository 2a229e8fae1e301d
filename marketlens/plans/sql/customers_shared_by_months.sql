-- For any two months: the customers active in each of them, and in both.
WITH active AS (
  SELECT DISTINCT b.customer_unique_id, strftime(try_strptime(p.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM purchases p JOIN buyers b USING (customer_id)
  WHERE p.order_status NOT IN ('canceled', 'unavailable') AND try_strptime(p.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
months AS (SELECT month, COUNT(*) AS customers FROM active GROUP BY 1),
shared AS (SELECT a.month AS first_month, b.month AS second_month, COUNT(*) AS customers FROM active a JOIN active b USING (customer_unique_id) GROUP BY 1, 2)
SELECT a.month AS first_month, b.month AS second_month, a.customers AS first_customers, b.customers AS second_customers,
       COALESCE(s.customers, 0) AS shared_customers
FROM months a JOIN months b ON a.month < b.month
LEFT JOIN shared s ON s.first_month = a.month AND s.second_month = b.month
