-- Runs of three or more comments on a post with no pause of over 30 minutes.
-- uses: distinct_comment_scores
WITH spaced AS (
    SELECT *, epoch_us(_CreationDate) - lag(epoch_us(_CreationDate)) OVER (
        PARTITION BY _PostId ORDER BY _CreationDate, _Id
    ) AS pause
    FROM distinct_comment_scores
    WHERE _PostId IS NOT NULL AND _CreationDate IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (
        PARTITION BY _PostId ORDER BY _CreationDate, _Id
    ) AS burst_no
    FROM spaced
)
SELECT _PostId, min(_CreationDate) AS burst_start, max(_CreationDate) AS burst_end,
       count(*) AS comment_count, count(*) FILTER (compound < -0.05) AS total_negative,
       avg(compound) AS average_compound, 2 * total_negative > comment_count AS is_heated
FROM numbered
GROUP BY _PostId, burst_no
HAVING count(*) >= 3
