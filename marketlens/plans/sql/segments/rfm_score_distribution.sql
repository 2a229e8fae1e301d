-- Customers per score, segment and high-value flag.
SELECT 'r_score' AS dimension, CAST(r_score AS TEXT) AS value, COUNT(*) AS customers FROM segments GROUP BY ALL
UNION ALL SELECT 'f_score', CAST(f_score AS TEXT), COUNT(*) FROM segments GROUP BY ALL
UNION ALL SELECT 'm_score', CAST(m_score AS TEXT), COUNT(*) FROM segments GROUP BY ALL
UNION ALL SELECT 'rfm_segment', rfm_segment, COUNT(*) FROM segments GROUP BY ALL
UNION ALL SELECT 'is_high_value', CAST(is_high_value AS TEXT), COUNT(*) FROM segments GROUP BY ALL
