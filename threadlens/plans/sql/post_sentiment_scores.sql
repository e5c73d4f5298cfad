-- The scores of every post.
-- uses: text_scores
SELECT * EXCLUDE (origin) FROM text_scores WHERE origin = 'post'
