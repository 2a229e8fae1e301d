-- Per purchase month and step of an order: how many started and finished it, and the median and 95th percentile of its hours.
WITH times AS (
  SELECT DISTINCT order_id, try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS bought,
         try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS approved,
         try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS shipped,
         try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS delivered
  FROM purchases
),
steps AS (
  SELECT bought, 'approval' AS step, bought AS a, approved AS b FROM times
  UNION ALL SELECT bought, 'handover', approved, shipped FROM times
  UNION ALL SELECT bought, 'delivery', shipped, delivered FROM times
)
SELECT strftime(bought, '%Y-%m') AS order_month, step, COUNT(*) AS started, COUNT(b) AS finished, COUNT(*) FILTER (b < a) AS reversed,
       quantile_cont(date_diff('second', a, b) / 3600, 0.5) FILTER (b >= a) AS median_hours,
       quantile_cont(date_diff('second', a, b) / 3600, 0.95) FILTER (b >= a) AS p95_hours
FROM steps
WHERE bought IS NOT NULL AND a IS NOT NULL
GROUP BY 1, 2
