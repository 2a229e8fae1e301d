-- Revenue, revenue share and customers of high-value rows.
SELECT SUM(total_item_value) FILTER (is_high_value_customer = 1) AS high_value_revenue,
       SUM(total_item_value) FILTER (is_high_value_customer = 1) / SUM(total_item_value) AS high_value_revenue_pct,
       COUNT(DISTINCT customer_id) FILTER (is_high_value_customer = 1) AS high_value_customers
FROM flat
