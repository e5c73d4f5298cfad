-- The 50 owners with the most accepted answers per top tag, less those who are no known users.
-- uses: top_tag_answers, post_sentiment_scores
WITH answers AS (
    SELECT *, _Id IN (SELECT _AcceptedAnswerId FROM forum_posts) AS is_accepted
    FROM top_tag_answers
    JOIN post_sentiment_scores USING (_Id)
    WHERE _OwnerUserId IS NOT NULL
), owners AS (
    SELECT _Tags, _OwnerUserId, count(*) FILTER (is_accepted) AS accepted_count,
           count(*) AS answer_count, avg(compound) FILTER (is_accepted) AS average_compound,
           row_number() OVER (PARTITION BY _Tags ORDER BY accepted_count DESC, _OwnerUserId) AS place
    FROM answers
    GROUP BY _Tags, _OwnerUserId
)
SELECT _Tags, _Id, _DisplayName, CAST(place AS INTEGER) AS expert_rank, accepted_count,
       answer_count, accepted_count / answer_count AS acceptance_rate, average_compound
FROM owners
JOIN forum_users ON _Id = _OwnerUserId
WHERE accepted_count > 0 AND place <= 50
