-- uses: post_sentiment_scores, distinct_comment_scores
WITH newcomers AS (
    SELECT _OwnerUserId AS asker, _Id AS question_id, epoch_us(_CreationDate) AS asked_at,
           epoch_us(_CreationDate) + 168 * 3600000000 AS week_end
    FROM forum_posts
    WHERE _PostTypeId = 1 AND _OwnerUserId IS NOT NULL AND _CreationDate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _OwnerUserId ORDER BY _CreationDate, _Id) = 1
), replies AS (
    SELECT _ParentId AS post_id, _OwnerUserId AS author, _CreationDate, compound
    FROM forum_posts JOIN post_sentiment_scores USING (_Id)
    WHERE _PostTypeId = 2
    UNION ALL
    SELECT c._PostId, c._UserId, c._CreationDate, s.compound
    FROM (SELECT DISTINCT * FROM forum_comments) c JOIN distinct_comment_scores s USING (_Id)
), received AS (
    SELECT asker, asked_at, week_end, 500 * count(compound) AS bar,
           sum(round(compound * 10000)) AS steps
    FROM newcomers LEFT JOIN replies
      ON post_id = question_id AND author IS DISTINCT FROM asker
     AND epoch_us(_CreationDate) >= asked_at AND epoch_us(_CreationDate) < week_end
    GROUP BY ALL
), judged AS (
    SELECT year(make_timestamp(asked_at))::INTEGER AS cohort_year,
           CASE WHEN bar = 0 THEN 'none' WHEN steps > bar THEN 'positive'
                WHEN steps < -bar THEN 'negative' ELSE 'neutral' END AS reception,
           EXISTS (FROM forum_posts
                   WHERE _OwnerUserId = asker AND epoch_us(_CreationDate) >= week_end) AS returned
    FROM received
)
SELECT cohort_year, reception, count(*) AS newcomer_count,
       count(*) FILTER (returned) AS returned_count, avg(returned::INTEGER) AS return_rate
FROM judged
GROUP BY cohort_year, reception
