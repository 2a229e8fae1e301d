-- Revenue of 2018 and 2017, the growth and its signed label.
WITH years AS (
  SELECT SUM(total_item_value) FILTER (order_date >= '2018-01-01' AND order_date < '2019-01-01') AS cy_revenue,
         SUM(total_item_value) FILTER (order_date >= '2017-01-01' AND order_date < '2018-01-01') AS py_revenue
  FROM flat
)
SELECT *, cy_revenue / py_revenue - 1 AS yoy_growth,
       CASE WHEN round(100 * (cy_revenue / py_revenue - 1), 1) > 0 THEN '+' ELSE '' END || printf('%.1f%%', 100 * (cy_revenue / py_revenue - 1)) AS yoy_label
FROM years
