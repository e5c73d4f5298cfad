-- The ten words that pull each top tag's questions up most, and the ten that pull down most.
-- uses: top_tag_questions, text_tokens
WITH words AS (
    SELECT _Tags, lower(token) AS word, count(*) AS occurrences, sum(valence) AS total
    FROM top_tag_questions
    JOIN text_tokens USING (_Id)
    WHERE origin = 'post' AND valence IS NOT NULL
    GROUP BY ALL
)
SELECT _Tags, word, if(total > 0, 'positive', 'negative') AS direction,
       CAST(row_number() OVER (
           PARTITION BY _Tags, total > 0 ORDER BY abs(total) DESC, word
       ) AS INTEGER) AS word_rank,
       occurrences, CAST(total AS DOUBLE) AS total_valence
FROM words
WHERE total <> 0
QUALIFY word_rank <= 10
