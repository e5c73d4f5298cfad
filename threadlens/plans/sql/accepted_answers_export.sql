-- Every post that is named as an accepted answer, with its scores.
-- uses: post_sentiment_scores
SELECT *
FROM forum_posts
JOIN post_sentiment_scores USING (_Id)
WHERE _Id IN (SELECT _AcceptedAnswerId FROM forum_posts)
