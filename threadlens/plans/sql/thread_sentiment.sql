-- The tone of each question, of its answers, and of the comments on either.
-- uses: post_sentiment_scores, distinct_comment_scores
WITH posts AS (
    SELECT * FROM forum_posts JOIN post_sentiment_scores USING (_Id)
), commented AS (
    SELECT CASE p._PostTypeId WHEN 1 THEN p._Id WHEN 2 THEN p._ParentId END AS question_id,
           count(*) AS comments, avg(c.compound) AS tone
    FROM distinct_comment_scores c
    JOIN forum_posts p ON p._Id = c._PostId
    GROUP BY ALL
)
SELECT q._Id, q.compound AS question_compound,
       count(a._Id) AS answer_count, avg(a.compound) AS answer_compound,
       max(a.compound) FILTER (a._Id = q._AcceptedAnswerId) AS accepted_compound,
       coalesce(comments, 0) AS comment_count, tone AS comment_compound
FROM posts q
LEFT JOIN posts a ON a._ParentId = q._Id AND a._PostTypeId = 2
LEFT JOIN commented ON question_id = q._Id
WHERE q._PostTypeId = 1
GROUP BY ALL
