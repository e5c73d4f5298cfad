-- Stored counters that differ from the rows present.
WITH checks AS (
    SELECT _Id, '_AnswerCount' AS counter_name, _AnswerCount AS stored_count,
           (SELECT count(*) FROM forum_posts a WHERE a._ParentId = p._Id AND a._PostTypeId = 2)
               AS actual_count
    FROM forum_posts p
    WHERE _PostTypeId = 1
    UNION ALL
    SELECT _Id, '_CommentCount', _CommentCount,
           (SELECT count(DISTINCT c._Id) FROM forum_comments c WHERE c._PostId = p._Id)
    FROM forum_posts p
)
SELECT * FROM checks WHERE coalesce(stored_count, 0) <> actual_count
