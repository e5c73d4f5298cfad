-- The plain text of every post.
-- uses: text_plain
SELECT _Id, plain_text FROM text_plain WHERE origin = 'post'
