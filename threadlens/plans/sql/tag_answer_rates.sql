-- How often and how fast each tag's questions are answered.
-- uses: question_tags
WITH outcomes AS (
    SELECT q._Id,
           count(a._Id) > 0 AS is_answered,
           bool_or(a._Id = q._AcceptedAnswerId) AS has_accepted,
           min(epoch_us(a._CreationDate) - epoch_us(q._CreationDate))
               FILTER (a._CreationDate >= q._CreationDate) AS wait
    FROM forum_posts q
    LEFT JOIN forum_posts a ON a._ParentId = q._Id AND a._PostTypeId = 2
    GROUP BY q._Id
)
SELECT _Tags, count(*) AS question_count,
       count(*) FILTER (is_answered) AS answered_count,
       count(*) FILTER (has_accepted) AS accepted_count,
       median(wait) / 1e6 AS median_wait_seconds
FROM question_tags
JOIN outcomes USING (_Id)
GROUP BY _Tags
