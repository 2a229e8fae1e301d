-- Customers in the top fifth by spend, with the category they spent most on; ties are kept.
WITH spend AS (
  SELECT customer_unique_id, SUM(revenue) AS total_spent
  FROM order_sales
  GROUP BY customer_unique_id
),
-- The threshold stands at position floor(0.8 n) + 1. Customers are counted by whole amounts first, then by cents within one of them.
units AS (SELECT FLOOR(COALESCE(total_spent, -1)) AS unit, COUNT(*) AS customers FROM spend GROUP BY unit),
upto AS (SELECT unit, customers, SUM(customers) OVER (ORDER BY unit) AS upto FROM units),
place AS (SELECT FLOOR(0.8 * SUM(customers)) + 1 AS position FROM units),
holding AS (SELECT unit, position - (upto - customers) AS position FROM upto, place WHERE position > upto - customers AND position <= upto),
amounts AS (
  SELECT total_spent AS amount, position, SUM(COUNT(*)) OVER (ORDER BY total_spent) AS upto
  FROM spend JOIN holding ON FLOOR(COALESCE(total_spent, -1)) = unit
  GROUP BY total_spent, position
),
threshold AS (SELECT MIN(amount) AS least FROM amounts WHERE upto >= position),
high AS (SELECT customer_unique_id, total_spent FROM spend WHERE total_spent >= (SELECT least FROM threshold)),
by_category AS (
  SELECT customer_unique_id, COALESCE(product_category_name_english, product_category_name) AS category, SUM(item_revenue(price, freight_value)) AS spent
  FROM buyer_lines
  JOIN products USING (product_id)
  LEFT JOIN category_names USING (product_category_name)
  GROUP BY customer_unique_id, category
),
ranked AS (
  SELECT *, RANK() OVER (PARTITION BY customer_unique_id ORDER BY spent DESC NULLS LAST) AS category_rank
  FROM by_category JOIN high USING (customer_unique_id)
)
SELECT customer_unique_id, CAST(total_spent AS DOUBLE) AS total_spent, category AS preferred_category,
       CAST(spent AS DOUBLE) AS category_spend, category_rank
FROM ranked
WHERE category_rank = 1
