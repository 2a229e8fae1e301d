-- Revenue share of high-value customers.
SELECT ROUND(100 * SUM(monetary) FILTER (is_high_value = 1) / SUM(monetary), 1) AS hv_pct FROM segments
