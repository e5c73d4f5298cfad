-- How an answer's compound follows its question's, per top tag.
-- uses: top_tag_answers, post_sentiment_scores
WITH pairs AS (
    SELECT t._Tags, q.compound AS x, a.compound AS y
    FROM top_tag_answers t
    JOIN forum_posts p ON p._Id = t._Id
    JOIN post_sentiment_scores a ON a._Id = t._Id
    JOIN post_sentiment_scores q ON q._Id = p._ParentId
)
SELECT _Tags, count(*) AS pair_count, avg(x) AS question_compound, avg(y) AS answer_compound,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope
FROM pairs
GROUP BY _Tags
