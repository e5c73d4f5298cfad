-- Broken links between posts, comments and users.
WITH links AS (
    SELECT 'answer_parent' AS link_name, _Id AS source_id, _ParentId AS target_id
    FROM forum_posts WHERE _PostTypeId = 2
    UNION SELECT 'accepted_answer', _Id, _AcceptedAnswerId FROM forum_posts
    UNION SELECT 'post_owner', _Id, _OwnerUserId FROM forum_posts
    UNION SELECT 'comment_post', _Id, _PostId FROM forum_comments
    UNION SELECT 'comment_user', _Id, _UserId FROM forum_comments
)
SELECT links.*, CASE
    WHEN target_id IS NULL
        THEN CASE WHEN link_name IN ('answer_parent', 'comment_post') THEN 'null_target' END
    WHEN link_name IN ('post_owner', 'comment_user')
        THEN CASE WHEN u._Id IS NULL THEN 'missing_target' END
    WHEN p._Id IS NULL THEN 'missing_target'
    WHEN link_name = 'answer_parent' AND p._PostTypeId IS DISTINCT FROM 1 THEN 'wrong_type'
    WHEN link_name = 'accepted_answer' AND p._PostTypeId IS DISTINCT FROM 2 THEN 'wrong_type'
    WHEN link_name = 'accepted_answer' AND p._ParentId IS DISTINCT FROM source_id THEN 'other_question'
END AS problem
FROM links
LEFT JOIN forum_posts p ON p._Id = target_id
LEFT JOIN forum_users u ON u._Id = target_id
WHERE problem IS NOT NULL
