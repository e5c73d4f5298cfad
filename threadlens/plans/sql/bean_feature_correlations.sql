-- Pearson's r per class and pair of features.
-- uses: bean_values
WITH pairs AS (
    SELECT a.Class, a.feature AS feature_x, b.feature AS feature_y,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM bean_values a
    JOIN bean_values b ON a.sample_id = b.sample_id AND a.feature < b.feature
    WHERE a.Class IS NOT NULL
)
SELECT Class, feature_x, feature_y, count(x) AS sample_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY ALL
