-- How much of each top tag's answering its busiest owners do.
-- uses: top_tag_answers
WITH owners AS (
    SELECT _Tags, count(*) AS answers,
           row_number() OVER busiest_first AS place,
           sum(count(*)) OVER busiest_first AS so_far,
           sum(count(*)) OVER (PARTITION BY _Tags) AS total
    FROM top_tag_answers
    WHERE _OwnerUserId IS NOT NULL
    GROUP BY _Tags, _OwnerUserId
    WINDOW busiest_first AS (PARTITION BY _Tags ORDER BY count(*) DESC, _OwnerUserId)
)
SELECT _Tags, CAST(sum(answers) AS BIGINT) AS answer_count, count(*) AS answerer_count,
       sum(answers) FILTER (place <= 50) / sum(answers) AS top_50_share,
       min(place) FILTER (2 * so_far >= total) AS answerers_for_half
FROM owners
GROUP BY _Tags
