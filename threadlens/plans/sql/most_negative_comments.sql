-- The ten most negative comments per top tag.
-- uses: top_tag_comments_scored
SELECT _Tags,
       CAST(row_number() OVER (PARTITION BY _Tags ORDER BY compound, _Id) AS INTEGER) AS comment_rank,
       _Id, _PostId, post_kind, _Text, compound
FROM (SELECT DISTINCT * FROM top_tag_comments_scored WHERE compound < -0.05)
QUALIFY comment_rank <= 10
