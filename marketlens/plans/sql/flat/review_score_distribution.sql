-- Rows per review score and the mean score of all scored rows.
SELECT review_score, COUNT(*) AS rows, SUM(review_score * COUNT(*)) OVER () / SUM(COUNT(*)) OVER () AS mean_score
FROM flat WHERE review_score IS NOT NULL GROUP BY review_score
