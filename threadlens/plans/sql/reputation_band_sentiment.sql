-- Mean compound by the author's reputation, in bands of powers of ten.
-- uses: post_sentiment_scores
WITH authors AS (
    SELECT _OwnerUserId, count(*) AS posts, avg(compound) AS tone
    FROM forum_posts
    JOIN post_sentiment_scores USING (_Id)
    GROUP BY ALL
)
SELECT coalesce(list_max([
           CAST(10 ** power AS BIGINT) FOR power IN range(19)
           IF CAST(10 ** power AS BIGINT) <= _Reputation
       ]), 0) AS band_floor,
       count(*) AS user_count, count(posts) AS author_count,
       CAST(coalesce(sum(posts), 0) AS BIGINT) AS post_count,
       sum(posts * tone) / sum(posts) AS compound_per_post, avg(tone) AS compound_per_author
FROM forum_users
LEFT JOIN authors ON _OwnerUserId = _Id
GROUP BY 1
