-- Distance, freight and delivery time per route between states.
WITH g AS (SELECT zip_code_prefix AS zip, MEDIAN(lat) AS lat, MEDIAN(lng) AS lng FROM (SELECT DISTINCT * FROM geolocation) GROUP BY 1),
p AS (
  SELECT DISTINCT order_id, customer_id,
         floor(epoch_us(try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S')
                        - try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) / 86400000000.0) AS days
  FROM purchases
),
j AS (
  SELECT s.seller_state, b.customer_state, l.freight_value, p.days,
         CASE WHEN f.lat IS NOT NULL AND t.lat IS NOT NULL THEN
           acos(least(1, sin(radians(f.lat)) * sin(radians(t.lat))
                + cos(radians(f.lat)) * cos(radians(t.lat)) * cos(radians(f.lng - t.lng)))) * 6371
         END AS km
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN p USING (order_id) JOIN (SELECT DISTINCT * FROM buyers) b USING (customer_id)
  JOIN sellers s USING (seller_id) LEFT JOIN g f ON f.zip = s.seller_zip_code LEFT JOIN g t ON t.zip = b.customer_zip_code
)
SELECT seller_state, customer_state, COUNT(*) AS items, AVG(km) AS avg_distance_km, AVG(freight_value) AS avg_freight,
       AVG(days) AS avg_delivery_days
FROM j GROUP BY ALL
