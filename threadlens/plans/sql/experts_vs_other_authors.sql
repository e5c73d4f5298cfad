-- Sentiment by the author's cohort and the kind of post, with all totals.
-- uses: top_users, post_sentiment_scores
WITH posts AS (
    SELECT s.*,
           CASE WHEN _OwnerUserId IN (SELECT _Id FROM top_users) THEN 'expert'
                WHEN _OwnerUserId IN (SELECT _Id FROM forum_users) THEN 'member'
                ELSE 'unknown' END AS author,
           CASE _PostTypeId WHEN 1 THEN 'question' WHEN 2 THEN 'answer' ELSE 'other' END AS kind
    FROM forum_posts
    JOIN post_sentiment_scores s USING (_Id)
)
SELECT coalesce(author, 'all') AS cohort, coalesce(kind, 'all') AS post_kind,
       count(*) AS post_count,
       avg(positive) AS average_positive, avg(negative) AS average_negative,
       avg(neutral) AS average_neutral, avg(compound) AS average_compound,
       avg(overall_is_positive) AS positive_share, avg(overall_is_negative) AS negative_share
FROM posts
GROUP BY CUBE (author, kind)
HAVING count(*) > 0
