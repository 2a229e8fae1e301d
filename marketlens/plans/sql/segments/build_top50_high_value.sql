-- The 50 high-value customers with the largest monetary value.
SELECT customer_unique_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_segment FROM segments WHERE is_high_value = 1 ORDER BY monetary DESC, customer_unique_id LIMIT 50
