-- The questions and answers of the top tags together.
-- uses: top_tag_questions, top_tag_answers
SELECT 'question' AS post_kind, _Id, _Tags FROM top_tag_questions
UNION ALL
SELECT 'answer', _Id, _Tags FROM top_tag_answers
