-- One row per question and occurrence of a top tag.
-- uses: post_tags, top_tags_report
SELECT p._Id, p._Body, t._Tags
FROM post_tags t
JOIN forum_posts p USING (_Id)
WHERE p._PostTypeId = 1 AND t._Tags IN (SELECT _Tags FROM top_tags_report)
