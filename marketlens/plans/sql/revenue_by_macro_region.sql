-- Orders, customers and revenue per macro-region of the buyer's state as stored.
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT * FROM p WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
j AS (
  SELECT v.order_id, b.customer_unique_id, l.price,
         CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2)) AS rev,
         CASE
           WHEN b.customer_state IN ('AM', 'PA', 'RO', 'RR', 'AC', 'AP', 'TO') THEN 'North'
           WHEN b.customer_state IN ('BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE', 'AL') THEN 'Northeast'
           WHEN b.customer_state IN ('GO', 'MT', 'MS', 'DF') THEN 'Central-West'
           ELSE 'South/Southeast'
         END AS region
  FROM v JOIN b ON v.customer_id = b.customer_id JOIN l ON l.order_id = v.order_id
)
SELECT region,
       COUNT(DISTINCT order_id) AS total_orders,
       COUNT(DISTINCT customer_unique_id) AS unique_customers,
       CAST(ROUND(SUM(rev), 2) AS DOUBLE) AS total_revenue,
       CAST(ROUND(AVG(CAST(price AS DECIMAL(18, 2))), 2) AS DOUBLE) AS avg_item_price
FROM j GROUP BY region
