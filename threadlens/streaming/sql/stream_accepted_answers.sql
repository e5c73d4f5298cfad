-- Every question paired with the answer that it accepted.
-- uses: post_sentiment_scores
SELECT q._Id AS question_id, a._Id AS answer_id, a._OwnerUserId,
       (epoch_us(a._CreationDate) - epoch_us(q._CreationDate)) / 1e6 AS wait_seconds, s.compound
FROM forum_posts q
JOIN forum_posts a ON a._Id = q._AcceptedAnswerId
JOIN post_sentiment_scores s ON s._Id = a._Id
WHERE q._PostTypeId = 1 AND a._PostTypeId = 2
