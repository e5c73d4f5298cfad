-- Comment sentiment per UTC day once all comments have arrived.
-- uses: distinct_comment_scores
SELECT CAST(make_timestamp(epoch_us(_CreationDate)) AS DATE) AS comment_day,
       count(*) AS comment_count,
       avg(positive) AS average_positive, avg(negative) AS average_negative,
       avg(neutral) AS average_neutral, avg(compound) AS average_compound,
       count(*) FILTER (compound > 0.05) AS total_positive,
       count(*) FILTER (compound < -0.05) AS total_negative
FROM distinct_comment_scores
WHERE _CreationDate IS NOT NULL
GROUP BY ALL
