-- Sentiment over every post.
-- uses: post_sentiment_scores
SELECT avg(positive) AS average_positive, avg(negative) AS average_negative,
       avg(neutral) AS average_neutral, avg(compound) AS average_compound,
       CAST(sum(overall_is_positive) AS BIGINT) AS total_positive,
       CAST(sum(overall_is_negative) AS BIGINT) AS total_negative,
       count(*) AS total_count
FROM post_sentiment_scores
