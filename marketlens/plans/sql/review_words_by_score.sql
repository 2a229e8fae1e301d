-- Words of reviews and how often the score beside them is low.
WITH r AS (
  SELECT review_score <= 2 AS low,
         list_distinct(regexp_extract_all(lower(COALESCE(review_comment_title, '') || chr(10) || COALESCE(review_comment_message, '')),
                                          '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*')) AS words
  FROM (SELECT DISTINCT * FROM reviews)
),
w AS (SELECT low, unnest(words) AS word FROM r),
per AS (SELECT word, COUNT(*) AS reviews, COUNT(*) FILTER (WHERE low) AS low_reviews FROM w GROUP BY 1)
SELECT word, reviews, low_reviews, low_reviews / reviews AS low_share,
       low_reviews / reviews / NULLIF((SELECT AVG(CAST(low AS INT)) FROM r WHERE len(words) > 0), 0) AS lift
FROM per
