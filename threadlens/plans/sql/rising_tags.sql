-- The ten tags that gained most in share in each UTC year.
-- uses: post_tags
WITH yearly AS (
    SELECT CAST(year(make_timestamp(epoch_us(_CreationDate))) AS INTEGER) AS post_year, _Tags,
           count(*) AS counts
    FROM post_tags
    WHERE _CreationDate IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT post_year, sum(counts) AS total FROM yearly GROUP BY ALL
)
SELECT y.post_year, y._Tags,
       CAST(row_number() OVER (
           PARTITION BY y.post_year
           ORDER BY y.counts * b.total - coalesce(p.counts, 0) * t.total DESC, y._Tags
       ) AS INTEGER) AS gain_rank,
       y.counts,
       coalesce(p.counts, 0) AS previous_counts,
       y.counts / t.total - previous_counts / b.total AS share_gain
FROM yearly y
JOIN totals t ON t.post_year = y.post_year
JOIN totals b ON b.post_year = y.post_year - 1
LEFT JOIN yearly p ON p.post_year = y.post_year - 1 AND p._Tags = y._Tags
WHERE y.counts * b.total > coalesce(p.counts, 0) * t.total
QUALIFY gain_rank <= 10
