-- Families of tags, as the transitive closure of their links.
-- uses: question_tags, tag_pairs
WITH RECURSIVE sizes AS (
    SELECT _Tags, count(*) AS question_count FROM question_tags GROUP BY ALL
), links AS (
    SELECT unnest([tag_a, tag_b]) AS one, unnest([tag_b, tag_a]) AS other
    FROM tag_pairs
    WHERE 2 * shared_questions > least(questions_a, questions_b)
), reach AS (
    SELECT _Tags AS origin, _Tags AS reached FROM sizes
    UNION
    SELECT origin, other FROM reach JOIN links ON one = reached
)
SELECT own._Tags, own.question_count,
       first(member._Tags ORDER BY member.question_count DESC, member._Tags) AS cluster_tag,
       count(*) AS cluster_size
FROM reach
JOIN sizes own ON own._Tags = origin
JOIN sizes member ON member._Tags = reached
GROUP BY ALL
