-- Each top tag's occurrences per UTC month.
-- uses: post_tags, top_tags_report
WITH monthly AS (
    SELECT _Tags,
           CAST(date_trunc('month', make_timestamp(epoch_us(_CreationDate))) AS DATE) AS month_start,
           count(*) AS counts
    FROM post_tags
    WHERE _CreationDate IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       counts / sum(counts) OVER (PARTITION BY month_start) AS month_share,
       CAST(sum(counts) OVER (PARTITION BY _Tags ORDER BY month_start) AS BIGINT) AS running_count
FROM monthly
QUALIFY _Tags IN (SELECT _Tags FROM top_tags_report)
