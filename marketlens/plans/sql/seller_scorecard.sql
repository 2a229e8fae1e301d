-- Service record of each seller.
WITH p AS (
  SELECT DISTINCT order_id, order_status,
         try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS carried,
         try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS delivered,
         try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS estimated
  FROM purchases
),
l AS (SELECT DISTINCT * FROM order_lines),
j AS (SELECT l.*, p.*, try_strptime(l.shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS lim FROM l JOIN p ON l.order_id = p.order_id),
line_part AS (
  SELECT seller_id,
         CAST(SUM(CAST(price AS DECIMAL(18, 2)) + CAST(freight_value AS DECIMAL(18, 2)))
              FILTER (WHERE order_status NOT IN ('canceled', 'unavailable')) AS DOUBLE) AS revenue,
         AVG(CAST(carried > lim AS INT)) AS late_handover_share
  FROM j GROUP BY 1
),
scores AS (SELECT order_id, AVG(review_score) AS score FROM (SELECT DISTINCT * FROM reviews) GROUP BY 1),
o AS (SELECT DISTINCT seller_id, order_id, order_status, delivered, estimated FROM j),
order_part AS (
  SELECT seller_id, COUNT(*) AS orders,
         COUNT(*) FILTER (WHERE order_status IN ('canceled', 'unavailable')) AS canceled_orders,
         AVG(CAST(CAST(delivered AS DATE) > CAST(estimated AS DATE) AS INT)) AS late_delivery_share,
         AVG(score) AS avg_review_score
  FROM o LEFT JOIN scores USING (order_id) GROUP BY 1
)
SELECT seller_id, seller_state, orders, canceled_orders, revenue, late_handover_share, late_delivery_share, avg_review_score
FROM order_part JOIN line_part USING (seller_id) LEFT JOIN sellers USING (seller_id)
