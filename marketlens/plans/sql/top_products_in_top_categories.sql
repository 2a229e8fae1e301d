-- Best five products by revenue of the five categories with the largest price sum over all orders.
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT * FROM p WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
cat AS (
  SELECT pr.product_id, COALESCE(cn.product_category_name_english, pr.product_category_name) AS category
  FROM products pr LEFT JOIN category_names cn ON pr.product_category_name = cn.product_category_name
),
per AS (
  SELECT cat.category, l.product_id,
         SUM(CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2))) AS revenue,
         COUNT(DISTINCT v.order_id) AS orders_count
  FROM v JOIN b ON v.customer_id = b.customer_id JOIN l ON l.order_id = v.order_id
  JOIN cat ON cat.product_id = l.product_id
  GROUP BY 1, 2
),
leaders AS (
  SELECT category FROM l JOIN cat USING (product_id) WHERE category IS NOT NULL GROUP BY 1 ORDER BY SUM(CAST(price AS DECIMAL(18, 2))) DESC, 1 LIMIT 5
),
ranked AS (
  SELECT *, RANK() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS r FROM per
)
SELECT category, product_id, CAST(revenue AS DOUBLE) AS product_revenue, orders_count,
       CAST(r AS INTEGER) AS rank_in_category
FROM ranked SEMI JOIN leaders USING (category) WHERE r <= 5
