-- New customers per buyer state in 2017 and 2018 (year of the first valid purchase with that state).
WITH p AS (SELECT DISTINCT * FROM purchases),
b AS (SELECT DISTINCT * FROM buyers),
firsts AS (
  SELECT b.customer_unique_id, b.customer_state,
         year(MIN(try_strptime(p.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'))) AS y
  FROM p JOIN b ON p.customer_id = b.customer_id
  WHERE p.order_status IS NOT NULL AND p.order_status NOT IN ('canceled', 'unavailable')
    AND try_strptime(p.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY 1, 2
),
per AS (
  SELECT customer_state, COUNT(*) FILTER (WHERE y = 2017) AS new_2017, COUNT(*) FILTER (WHERE y = 2018) AS new_2018
  FROM firsts GROUP BY customer_state
)
SELECT customer_state, new_2017, new_2018, new_2018 - new_2017 AS delta,
       CAST(ROUND(CAST(100 * (new_2018 - new_2017) AS DECIMAL(38, 10)) / new_2017, 1) AS DOUBLE)
         AS yoy_acquisition_growth_pct
FROM per WHERE new_2017 > 0 AND new_2018 > 0
