-- The 10 sellers with the most revenue from valid orders.
WITH totals AS (
  SELECT seller_id, COUNT(DISTINCT order_id) AS total_orders, SUM(item_revenue(price, freight_value)) AS revenue,
         ROUND(AVG(exact_money(price)), 2) AS avg_price
  FROM buyer_lines
  WHERE is_sale(order_status)
  GROUP BY seller_id
)
SELECT seller_id, seller_state, seller_city, total_orders,
       CAST(revenue AS DOUBLE) AS total_revenue, CAST(avg_price AS DOUBLE) AS avg_price_per_item
FROM totals JOIN sellers USING (seller_id)
ORDER BY revenue DESC NULLS LAST, seller_id
LIMIT 10
