-- Nulls of the key columns, numbers of rows, orders and customers, and the range of order dates.
WITH nulls AS (
  SELECT COUNT(*) - COUNT(COLUMNS(['order_id', 'order_date', 'order_year', 'customer_id', 'customer_state', 'customer_region', 'product_category_english', 'price', 'total_item_value', 'rfm_segment', 'customer_cohort_month'])) FROM flat
)
SELECT item, value, NULL AS text FROM (UNPIVOT nulls ON COLUMNS(*) INTO NAME item VALUE value)
UNION ALL SELECT 'rows', COUNT(*), NULL FROM flat
UNION ALL SELECT 'distinct_orders', COUNT(DISTINCT order_id), NULL FROM flat
UNION ALL SELECT 'distinct_customers', COUNT(DISTINCT customer_unique_id), NULL FROM flat
UNION ALL SELECT 'first_order_date', NULL, strftime(MIN(order_date), '%Y-%m-%d %H:%M:%S') FROM flat
UNION ALL SELECT 'last_order_date', NULL, strftime(MAX(order_date), '%Y-%m-%d %H:%M:%S') FROM flat
