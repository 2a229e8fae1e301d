-- Count, mean, deviation, range and quartiles of recency, frequency and monetary value.
WITH long AS (
  SELECT 'recency' AS metric, CAST(recency AS DOUBLE) AS v FROM segments UNION ALL SELECT 'frequency', frequency FROM segments UNION ALL SELECT 'monetary', monetary FROM segments
)
SELECT metric, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min, QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM long GROUP BY 1
