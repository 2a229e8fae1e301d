-- High-value customers with the category they spent most on (all statuses), ties kept.
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT * FROM p WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
j AS (
  SELECT b.customer_unique_id, CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2)) AS rev
  FROM v JOIN b ON v.customer_id = b.customer_id JOIN l ON l.order_id = v.order_id
),
spend AS (SELECT customer_unique_id, SUM(rev) AS total_spent FROM j GROUP BY 1),
ordered AS (
  SELECT total_spent, ROW_NUMBER() OVER (ORDER BY total_spent ASC NULLS FIRST, customer_unique_id) AS pos FROM spend
),
thr AS (SELECT o.total_spent AS t FROM ordered o WHERE o.pos = (SELECT floor(0.8 * COUNT(*)) + 1 FROM spend)),
hv AS (SELECT s.customer_unique_id, s.total_spent FROM spend s, thr WHERE s.total_spent >= thr.t),
cat AS (
  SELECT pr.product_id, COALESCE(cn.product_category_name_english, pr.product_category_name) AS category
  FROM products pr LEFT JOIN category_names cn ON pr.product_category_name = cn.product_category_name
),
person_orders AS (SELECT p.order_id, b.customer_unique_id FROM p JOIN b ON p.customer_id = b.customer_id),
cs AS (
  SELECT po.customer_unique_id, cat.category,
         SUM(CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2))) AS spend
  FROM l JOIN person_orders po ON l.order_id = po.order_id JOIN cat ON cat.product_id = l.product_id
  WHERE po.customer_unique_id IN (SELECT customer_unique_id FROM hv)
  GROUP BY 1, 2
),
ranked AS (SELECT *, RANK() OVER (PARTITION BY customer_unique_id ORDER BY spend DESC NULLS LAST) AS r FROM cs)
SELECT hv.customer_unique_id, CAST(hv.total_spent AS DOUBLE) AS total_spent, ranked.category AS preferred_category,
       CAST(ranked.spend AS DOUBLE) AS category_spend, CAST(ranked.r AS INTEGER) AS category_rank
FROM ranked JOIN hv ON ranked.customer_unique_id = hv.customer_unique_id
WHERE ranked.r = 1
