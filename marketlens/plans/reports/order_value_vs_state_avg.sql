-- Each valid order's value against the mean order value of its buyer's state.
WITH states AS (SELECT customer_state AS state, SUM(revenue) / COUNT(revenue) AS mean_value FROM order_sales GROUP BY customer_state)
SELECT order_id, customer_unique_id, customer_state, CAST(revenue AS DOUBLE) AS order_value,
       CAST(ROUND(mean_value, 2) AS DOUBLE) AS state_avg_order_value,
       CAST(ROUND(revenue - mean_value, 2) AS DOUBLE) AS diff_from_state_avg
FROM order_sales JOIN states ON customer_state <=> state
