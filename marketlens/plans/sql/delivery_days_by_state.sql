-- Mean delivery days (floored from purchase to delivery) per buyer state over the reporting rows.
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
l AS (SELECT DISTINCT * FROM order_lines),
f AS (
  SELECT b.customer_state,
         floor(epoch_us(try_strptime(p.order_delivered_customer_date, '%Y-%m-%d %H:%M:%S')
                        - try_strptime(p.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) / 86400000000.0)
           AS delivery_days
  FROM l JOIN p ON l.order_id = p.order_id LEFT JOIN b ON p.customer_id = b.customer_id
)
SELECT customer_state, AVG(delivery_days) AS avg_delivery_days, COUNT(*) AS rows
FROM f GROUP BY customer_state
