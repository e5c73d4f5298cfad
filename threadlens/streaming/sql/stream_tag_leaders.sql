-- The 50 busiest answerers per top tag once all answers have arrived.
-- uses: top_tag_answers
SELECT _Tags, _OwnerUserId,
       CAST(row_number() OVER (
           PARTITION BY _Tags ORDER BY count(*) DESC, _OwnerUserId
       ) AS INTEGER) AS leader_rank,
       count(*) AS answer_count
FROM top_tag_answers
WHERE _OwnerUserId IS NOT NULL
GROUP BY _Tags, _OwnerUserId
QUALIFY leader_rank <= 50
