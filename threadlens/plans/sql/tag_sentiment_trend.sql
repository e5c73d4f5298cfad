-- Mean compound per top tag and UTC month, and over that month and the two before.
-- uses: top_tag_posts, post_sentiment_scores
WITH dated AS (
    SELECT post_kind, t._Tags, compound,
           CAST(date_trunc('month', make_timestamp(epoch_us(_CreationDate))) AS DATE) AS month_start
    FROM top_tag_posts t
    JOIN forum_posts USING (_Id)
    JOIN post_sentiment_scores USING (_Id)
    WHERE _CreationDate IS NOT NULL
)
SELECT post_kind, _Tags, month_start, count(*) AS post_count, avg(compound) AS average_compound,
       (SELECT avg(r.compound) FROM dated r
        WHERE r.post_kind = d.post_kind AND r._Tags = d._Tags
          AND date_diff('month', r.month_start, d.month_start) BETWEEN 0 AND 2) AS trailing_compound
FROM dated d
GROUP BY post_kind, _Tags, month_start
