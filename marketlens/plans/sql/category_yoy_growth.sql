-- Category revenue of valid orders in 2017 and 2018, growth, and the top-five flag.
WITH p AS (SELECT DISTINCT * FROM purchases),
l AS (SELECT DISTINCT * FROM order_lines),
v AS (
  SELECT *, try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS ts
  FROM p WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
),
cat AS (
  SELECT pr.product_id, COALESCE(cn.product_category_name_english, pr.product_category_name) AS category
  FROM products pr LEFT JOIN category_names cn ON pr.product_category_name = cn.product_category_name
),
per AS (
  SELECT cat.category,
         COALESCE(SUM(CASE WHEN year(v.ts) = 2017 THEN CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2)) END), 0) AS a,
         COALESCE(SUM(CASE WHEN year(v.ts) = 2018 THEN CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2)) END), 0) AS b
  FROM v JOIN l ON l.order_id = v.order_id JOIN cat ON cat.product_id = l.product_id
  WHERE year(v.ts) IN (2017, 2018) AND cat.category IS NOT NULL
  GROUP BY 1
),
top5 AS (SELECT category FROM per ORDER BY a + b DESC, category ASC LIMIT 5)
SELECT per.category, CAST(a AS DOUBLE) AS revenue_2017, CAST(b AS DOUBLE) AS revenue_2018,
       CAST(b - a AS DOUBLE) AS revenue_delta,
       CAST(ROUND(CAST(100 * (b - a) AS DECIMAL(38, 10)) / a, 1) AS DOUBLE) AS yoy_growth_pct,
       CASE WHEN top5.category IS NOT NULL THEN 'Yes' ELSE 'No' END AS is_top5_high_value
FROM per LEFT JOIN top5 ON per.category = top5.category
WHERE a > 0 AND b > 0
