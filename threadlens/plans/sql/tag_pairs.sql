-- Pairs of tags that at least two questions share.
-- uses: question_tags
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY _Tags) AS questions FROM question_tags
)
SELECT a._Tags AS tag_a, b._Tags AS tag_b, count(*) AS shared_questions,
       a.questions AS questions_a, b.questions AS questions_b,
       count(*) / (a.questions + b.questions - count(*)) AS jaccard
FROM sized a
JOIN sized b ON a._Id = b._Id AND a._Tags < b._Tags
GROUP BY a._Tags, b._Tags, a.questions, b.questions
HAVING count(*) >= 2
