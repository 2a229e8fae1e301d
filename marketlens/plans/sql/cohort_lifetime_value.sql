-- Revenue per cohort and month since the first purchase, and the average spent by then, months without purchases included.
WITH orders AS (
  SELECT DISTINCT b.customer_unique_id, p.order_id, date_trunc('month', try_strptime(p.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS month
  FROM purchases p JOIN buyers b USING (customer_id)
  WHERE p.order_status NOT IN ('canceled', 'unavailable') AND try_strptime(p.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
cohorts AS (SELECT customer_unique_id, MIN(month) AS cohort FROM orders GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1),
periods AS (
  SELECT cohort, cohort_size, UNNEST(range(0, date_diff('month', cohort, (SELECT MAX(month) FROM orders)) + 1)) AS period FROM sizes
),
spent AS (
  SELECT cohort, date_diff('month', cohort, month) AS period, SUM(CAST(price AS DECIMAL(18, 2)) + CAST(freight_value AS DECIMAL(18, 2))) AS revenue
  FROM orders JOIN cohorts USING (customer_unique_id) JOIN (SELECT DISTINCT * FROM order_lines) USING (order_id)
  GROUP BY 1, 2
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(period AS INTEGER) AS period_number, cohort_size,
       CAST(COALESCE(revenue, 0) AS DOUBLE) AS revenue,
       CAST(SUM(COALESCE(revenue, 0)) OVER (PARTITION BY cohort ORDER BY period) AS DOUBLE) / cohort_size AS value_per_customer
FROM periods LEFT JOIN spent USING (cohort, period)
