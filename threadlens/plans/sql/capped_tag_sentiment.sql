-- Mean scores per top tag over the first 1,200 rows of each kind.
-- uses: top_tag_posts, post_sentiment_scores
WITH taken AS (
    SELECT * FROM top_tag_posts
    QUALIFY row_number() OVER (PARTITION BY post_kind ORDER BY _Id, _Tags) <= 1200
)
SELECT post_kind, _Tags, count(*) AS post_count,
       avg(positive) AS average_positive, avg(negative) AS average_negative,
       avg(neutral) AS average_neutral, avg(compound) AS average_compound
FROM taken
JOIN post_sentiment_scores USING (_Id)
GROUP BY ALL
