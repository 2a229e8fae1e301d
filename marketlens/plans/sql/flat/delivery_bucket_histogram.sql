-- Rows per delivery time; one that is missing counts as zero days.
WITH days AS (SELECT COALESCE(delivery_days, 0) AS d FROM flat)
SELECT CASE WHEN d <= 3 THEN '0–3 days' WHEN d <= 7 THEN '4–7 days' WHEN d <= 14 THEN '8–14 days' WHEN d <= 21 THEN '15–21 days' WHEN d <= 30 THEN '22–30 days' ELSE '30+ days' END AS bucket,
       CASE WHEN d <= 3 THEN 1 WHEN d <= 7 THEN 2 WHEN d <= 14 THEN 3 WHEN d <= 21 THEN 4 WHEN d <= 30 THEN 5 ELSE 6 END AS bucket_order, COUNT(*) AS rows
FROM days GROUP BY 1, 2
