-- Best five products by revenue inside each category, ties sharing a rank.
WITH totals AS (
  SELECT product_id, SUM(item_revenue(price, freight_value)) AS revenue, COUNT(DISTINCT order_id) AS orders_count
  FROM buyer_lines
  WHERE is_sale(order_status)
  GROUP BY product_id
),
ranked AS (
  SELECT COALESCE(product_category_name_english, product_category_name) AS category, product_id, revenue, orders_count,
         RANK() OVER (PARTITION BY COALESCE(product_category_name_english, product_category_name)
                      ORDER BY revenue DESC NULLS LAST) AS rank_in_category
  FROM totals JOIN products USING (product_id) LEFT JOIN category_names USING (product_category_name)
)
SELECT category, product_id, CAST(revenue AS DOUBLE) AS product_revenue, orders_count, rank_in_category
FROM ranked
WHERE rank_in_category <= 5
