-- Revenue of valid orders per month of 2017 and 2018.
SELECT strftime(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month, CAST(SUM(CAST(price AS DECIMAL(18, 2)) + CAST(freight_value AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT * FROM purchases) JOIN (SELECT DISTINCT * FROM order_lines) USING (order_id)
WHERE order_status NOT IN ('canceled', 'unavailable') AND year(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) IN (2017, 2018)
GROUP BY 1
