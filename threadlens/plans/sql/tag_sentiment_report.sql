-- Mean scores of questions and of answers per top tag.
-- uses: top_tag_posts, post_sentiment_scores
SELECT post_kind, _Tags, count(*) AS post_count,
       avg(positive) AS average_positive, avg(negative) AS average_negative,
       avg(neutral) AS average_neutral, avg(compound) AS average_compound,
       CAST(row_number() OVER (
           PARTITION BY post_kind ORDER BY round(avg(compound), 9) DESC, _Tags
       ) AS INTEGER) AS polarity_rank
FROM top_tag_posts
JOIN post_sentiment_scores USING (_Id)
GROUP BY post_kind, _Tags
