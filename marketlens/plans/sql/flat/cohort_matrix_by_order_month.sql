-- Customer ids per cohort month and order month.
SELECT customer_cohort_month, order_month_label AS order_period, COUNT(DISTINCT customer_id) AS customer_count FROM flat GROUP BY 1, 2
