-- One row per answer and occurrence of a top tag on its question.
-- uses: top_tag_questions
SELECT a._Id, a._Body, q._Tags, a._OwnerUserId
FROM forum_posts a
JOIN top_tag_questions q ON q._Id = a._ParentId
WHERE a._PostTypeId = 2
