-- New customers per buyer state in 2017 and 2018, by the year of their first valid order there.
WITH firsts AS (
  SELECT customer_unique_id, customer_state, YEAR(MIN(read_time(order_purchase_timestamp))) AS year
  FROM buyer_orders
  WHERE is_sale(order_status)
  GROUP BY customer_unique_id, customer_state
),
totals AS (
  SELECT customer_state, COUNT_IF(year = 2017) AS new_2017, COUNT_IF(year = 2018) AS new_2018
  FROM firsts
  GROUP BY customer_state
)
SELECT customer_state, new_2017, new_2018, new_2018 - new_2017 AS delta,
       CAST(ROUND(CAST(100 * (new_2018 - new_2017) AS DECIMAL(20, 0)) / new_2017, 1) AS DOUBLE) AS yoy_acquisition_growth_pct
FROM totals
WHERE new_2017 > 0 AND new_2018 > 0
