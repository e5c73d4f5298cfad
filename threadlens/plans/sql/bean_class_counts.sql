-- The frequency of each label.
SELECT Class, count(*) AS sample_count,
       nullif(count(Class), 0) / sum(count(Class)) OVER () AS class_share,
       CASE WHEN Class IS NOT NULL
            THEN CAST(row_number() OVER (ORDER BY count(Class) DESC, Class) AS INTEGER)
       END AS class_rank
FROM bean_samples
GROUP BY Class
