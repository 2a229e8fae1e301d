-- Recency, monetary value and segment of every customer.
SELECT customer_unique_id, recency, monetary, rfm_segment FROM segments
