-- One row per question and distinct tag.
-- uses: post_tags
SELECT DISTINCT _Id, _Tags FROM post_tags WHERE _PostTypeId = 1
