-- Orders and customer ids per cohort month.
SELECT customer_cohort_month, COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_id) AS customers FROM flat GROUP BY 1
