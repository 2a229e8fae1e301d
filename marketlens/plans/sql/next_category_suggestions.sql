-- The three categories with the largest share of common buyers that each customer hasn't bought.
WITH bought AS (
  SELECT DISTINCT b.customer_unique_id AS customer, COALESCE(n.product_category_name_english, r.product_category_name) AS category
  FROM purchases p JOIN buyers b USING (customer_id) JOIN order_lines l USING (order_id) JOIN products r USING (product_id)
  LEFT JOIN category_names n USING (product_category_name)
  WHERE p.order_status NOT IN ('canceled', 'unavailable') AND r.product_category_name IS NOT NULL
),
alone AS (SELECT category, COUNT(*) AS n FROM bought GROUP BY 1),
pull AS (
  SELECT a.category AS because_of, b.category, COUNT(*) / ANY_VALUE(n) AS score
  FROM bought a JOIN bought b USING (customer) JOIN alone ON alone.category = a.category
  WHERE a.category != b.category GROUP BY 1, 2
),
options AS (
  SELECT b.customer, p.category, p.score, p.because_of
  FROM bought b JOIN pull p ON p.because_of = b.category
  ANTI JOIN bought o ON o.customer = b.customer AND o.category = p.category
  QUALIFY ROW_NUMBER() OVER (PARTITION BY b.customer, p.category ORDER BY p.score DESC, p.because_of) = 1
)
SELECT customer AS customer_unique_id, CAST(ROW_NUMBER() OVER (PARTITION BY customer ORDER BY score DESC, category) AS INTEGER) AS position, category, score, because_of
FROM options
QUALIFY position <= 3
