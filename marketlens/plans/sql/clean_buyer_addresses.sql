-- Buyers with their state from its own text or else from most places of their postal code, and their city in one spelling.
WITH codes AS (
  SELECT UNNEST(['AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA', 'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO']) AS code
),
places AS (
  SELECT zip_code_prefix AS zip, upper(trim(state)) AS state, COUNT(*) AS n FROM (SELECT DISTINCT * FROM geolocation) GROUP BY ALL
),
known AS (
  SELECT * FROM places WHERE state IN (SELECT code FROM codes)
),
postal AS (SELECT DISTINCT ON (zip) zip, state FROM known ORDER BY zip, n DESC, state),
buyer AS (
  SELECT *, CASE WHEN upper(trim(customer_state)) IN (SELECT code FROM codes) THEN upper(trim(customer_state)) END AS own
  FROM (SELECT DISTINCT * FROM buyers)
)
SELECT customer_id, customer_unique_id, customer_zip_code, regexp_replace(trim(lower(customer_city)), '\s+', ' ', 'g') AS customer_city,
       COALESCE(own, state) AS customer_state,
       CASE WHEN COALESCE(own, state) IN ('SP', 'RJ', 'MG', 'ES', 'PR', 'SC', 'RS') THEN 'South/Southeast'
            WHEN COALESCE(own, state) IN ('AM', 'PA', 'RO', 'RR', 'AC', 'AP', 'TO') THEN 'North'
            WHEN COALESCE(own, state) IN ('GO', 'MT', 'MS', 'DF') THEN 'Central-West'
            WHEN COALESCE(own, state) IS NULL THEN 'Other' ELSE 'Northeast' END AS customer_region,
       CASE WHEN own IS NOT NULL THEN 'stored' WHEN state IS NOT NULL THEN 'postal' ELSE 'none' END AS state_source
FROM buyer LEFT JOIN postal ON customer_zip_code = zip
