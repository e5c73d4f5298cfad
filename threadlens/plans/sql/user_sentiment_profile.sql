-- Every user's activity and tone.
-- uses: post_sentiment_scores, distinct_comment_scores
WITH posted AS (
    SELECT _OwnerUserId, _PostTypeId, count(*) AS texts, avg(compound) AS tone
    FROM forum_posts
    JOIN post_sentiment_scores USING (_Id)
    GROUP BY ALL
), commented AS (
    SELECT _UserId, count(*) AS texts, avg(compound) AS tone
    FROM distinct_comment_scores
    GROUP BY ALL
)
SELECT _Id, _Reputation,
       coalesce(q.texts, 0) AS question_count, coalesce(a.texts, 0) AS answer_count,
       coalesce(c.texts, 0) AS comment_count,
       q.tone AS question_compound, a.tone AS answer_compound, c.tone AS comment_compound
FROM forum_users
LEFT JOIN posted q ON q._OwnerUserId = _Id AND q._PostTypeId = 1
LEFT JOIN posted a ON a._OwnerUserId = _Id AND a._PostTypeId = 2
LEFT JOIN commented c ON c._UserId = _Id
