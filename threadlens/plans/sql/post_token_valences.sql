-- The sentiment words of every post.
-- uses: text_tokens
SELECT _Id, CAST(token_no AS INTEGER) AS token_no, token, CAST(valence AS DOUBLE) AS valence
FROM text_tokens
WHERE origin = 'post' AND valence IS NOT NULL
