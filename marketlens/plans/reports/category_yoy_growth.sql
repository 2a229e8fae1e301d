-- Category revenue in 2017 and 2018, growth, and whether the category is one of the five largest.
WITH totals AS (
  SELECT COALESCE(product_category_name_english, product_category_name) AS category,
         SUM(item_revenue(price, freight_value)) FILTER (WHERE YEAR(read_time(order_purchase_timestamp)) = 2017) AS y2017,
         SUM(item_revenue(price, freight_value)) FILTER (WHERE YEAR(read_time(order_purchase_timestamp)) = 2018) AS y2018
  FROM all_lines
  JOIN products USING (product_id)
  LEFT JOIN category_names USING (product_category_name)
  WHERE is_sale(order_status)
  GROUP BY category
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY COALESCE(y2017, 0) + COALESCE(y2018, 0) DESC, category) AS place
  FROM totals
  WHERE category IS NOT NULL
)
SELECT category, CAST(y2017 AS DOUBLE) AS revenue_2017, CAST(y2018 AS DOUBLE) AS revenue_2018,
       CAST(y2018 - y2017 AS DOUBLE) AS revenue_delta, CAST(ROUND(100 * (y2018 - y2017) / y2017, 1) AS DOUBLE) AS yoy_growth_pct,
       IF(place <= 5, 'Yes', 'No') AS is_top5_high_value
FROM ranked
WHERE y2017 > 0 AND y2018 > 0
