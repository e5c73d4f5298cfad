-- Mean scores of the comments on questions and on answers per top tag.
-- uses: top_tag_comments_scored
SELECT post_kind, _Tags, count(*) AS comment_count,
       avg(positive) AS average_positive, avg(negative) AS average_negative,
       avg(neutral) AS average_neutral, avg(compound) AS average_compound
FROM top_tag_comments_scored
GROUP BY ALL
