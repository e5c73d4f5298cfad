-- Mean scores and votes of accepted and other answers per top tag.
-- uses: top_tag_answers, post_sentiment_scores
SELECT a._Tags,
       coalesce(a._Id IN (SELECT _AcceptedAnswerId FROM forum_posts), false) AS is_accepted,
       count(*) AS answer_count,
       avg(positive) AS average_positive, avg(negative) AS average_negative,
       avg(neutral) AS average_neutral, avg(compound) AS average_compound,
       avg(_Score) AS mean_votes
FROM top_tag_answers a
JOIN forum_posts USING (_Id)
JOIN post_sentiment_scores USING (_Id)
GROUP BY 1, 2
