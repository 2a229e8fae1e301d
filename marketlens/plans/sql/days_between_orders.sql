-- Days between each customer's consecutive orders, any status, rounded half up.
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
o AS (
  SELECT b.customer_unique_id, p.order_id, try_strptime(p.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS ts
  FROM p JOIN b ON p.customer_id = b.customer_id
),
s AS (
  SELECT *, LAG(ts) OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id) AS prev_ts
  FROM o WHERE ts IS NOT NULL
)
SELECT customer_unique_id, order_id, ts AS order_date, prev_ts AS prev_order_date,
       CAST(sign(epoch_us(ts - prev_ts)) * floor(abs(epoch_us(ts - prev_ts)) / 86400000000.0 + 0.5) AS BIGINT)
         AS days_since_prev_order
FROM s WHERE prev_ts IS NOT NULL
