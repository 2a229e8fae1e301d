-- Customers, means, revenue and revenue share per segment.
SELECT rfm_segment, COUNT(*) AS customer_count, ROUND(AVG(recency), 2) AS avg_recency, ROUND(AVG(frequency), 2) AS avg_frequency, ROUND(AVG(monetary), 2) AS avg_monetary,
       SUM(monetary) AS total_revenue, ROUND(100 * SUM(monetary) / SUM(SUM(monetary)) OVER (), 2) AS revenue_pct
FROM segments GROUP BY 1
