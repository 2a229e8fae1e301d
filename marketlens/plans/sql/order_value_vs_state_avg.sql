-- Each valid order's value against the mean order value of its buyer's state (null state is its own).
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT * FROM p WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
per AS (
  SELECT v.order_id, b.customer_unique_id, b.customer_state,
         SUM(CAST(l.price AS DECIMAL(18, 2)) + CAST(l.freight_value AS DECIMAL(18, 2))) AS value
  FROM v JOIN b ON v.customer_id = b.customer_id JOIN l ON l.order_id = v.order_id
  GROUP BY 1, 2, 3
),
states AS (SELECT customer_state, AVG(value) AS mean_value FROM per GROUP BY customer_state)
SELECT per.order_id, per.customer_unique_id, per.customer_state,
       CAST(per.value AS DOUBLE) AS order_value,
       CAST(ROUND(states.mean_value, 2) AS DOUBLE) AS state_avg_order_value,
       CAST(ROUND(per.value - states.mean_value, 2) AS DOUBLE) AS diff_from_state_avg
FROM per JOIN states ON per.customer_state IS NOT DISTINCT FROM states.customer_state
