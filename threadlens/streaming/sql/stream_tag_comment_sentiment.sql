-- Comment sentiment per top tag once all comments have arrived.
-- uses: top_tag_posts, distinct_comment_scores
SELECT post_kind, _Tags, count(*) AS comment_count,
       avg(positive) AS average_positive, avg(negative) AS average_negative,
       avg(neutral) AS average_neutral, avg(compound) AS average_compound
FROM distinct_comment_scores c
JOIN top_tag_posts p ON p._Id = c._PostId
GROUP BY ALL
