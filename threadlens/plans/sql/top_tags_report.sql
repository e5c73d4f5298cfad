-- The 20 commonest tags.
-- uses: post_tags
SELECT _Tags,
       CAST(row_number() OVER (ORDER BY count(*) DESC, _Tags) AS INTEGER) AS tag_rank,
       count(*) AS counts,
       count(*) / 1e6 AS posts_millions
FROM post_tags
GROUP BY _Tags
QUALIFY tag_rank <= 20
