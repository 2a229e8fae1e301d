-- The 20 categories with the most revenue from valid orders.
WITH p AS (SELECT DISTINCT * FROM purchases),
l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT * FROM p WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
cat AS (
  SELECT pr.product_id,
         COALESCE(cn.product_category_name_english, pr.product_category_name, 'Unknown') AS category
  FROM products pr LEFT JOIN category_names cn ON pr.product_category_name = cn.product_category_name
),
j AS (
  SELECT cat.category, l.order_id, l.price,
         CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2)) AS rev
  FROM l JOIN v ON l.order_id = v.order_id JOIN cat ON l.product_id = cat.product_id
)
SELECT category,
       COUNT(DISTINCT order_id) AS total_orders,
       CAST(ROUND(SUM(rev), 2) AS DOUBLE) AS total_revenue,
       CAST(ROUND(AVG(CAST(price AS DECIMAL(18, 2))), 2) AS DOUBLE) AS avg_item_price
FROM j GROUP BY category
ORDER BY SUM(rev) DESC NULLS LAST, category ASC
LIMIT 20
