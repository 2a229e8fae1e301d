-- Distinct customers per cohort month and months since their first counted purchase.
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
o AS (
  SELECT b.customer_unique_id, try_strptime(p.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS ts
  FROM p JOIN b ON p.customer_id = b.customer_id
  WHERE p.order_status IS NOT NULL AND p.order_status NOT IN ('canceled', 'unavailable')
),
m AS (
  SELECT DISTINCT customer_unique_id, year(ts) * 12 + month(ts) AS mi FROM o WHERE ts IS NOT NULL
),
c AS (SELECT customer_unique_id, MIN(mi) AS ci FROM m GROUP BY customer_unique_id)
SELECT printf('%04d-%02d', (c.ci - 1) // 12, c.ci - ((c.ci - 1) // 12) * 12) AS cohort_month,
       CAST(m.mi - c.ci AS INTEGER) AS period_number,
       COUNT(DISTINCT m.customer_unique_id) AS customers
FROM m JOIN c ON m.customer_unique_id = c.customer_unique_id
GROUP BY 1, 2
