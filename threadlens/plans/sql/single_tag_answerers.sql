-- Everyone who answers in one tag.
-- uses: post_tags, post_sentiment_scores
SELECT a._OwnerUserId, count(*) AS answer_count, count(a._OwnerUserId) AS total_accepted_answers,
       avg(positive) AS average_positive, avg(negative) AS average_negative,
       avg(neutral) AS average_neutral, avg(compound) AS average_compound
FROM post_tags q
JOIN forum_posts a ON a._ParentId = q._Id AND a._PostTypeId = 2
JOIN post_sentiment_scores s ON s._Id = a._Id
WHERE q._PostTypeId = 1 AND q._Tags = 'zorvex'
GROUP BY ALL
