-- The 50 busiest answerers per top tag, less those who are no known users.
-- uses: top_tag_answers, post_sentiment_scores
WITH leaders AS (
    SELECT _Tags, _OwnerUserId, count(*) AS total_accepted_answers,
           avg(positive) AS average_positive, avg(negative) AS average_negative,
           avg(neutral) AS average_neutral, avg(compound) AS average_compound
    FROM top_tag_answers
    JOIN post_sentiment_scores USING (_Id)
    WHERE _OwnerUserId IS NOT NULL
    GROUP BY _Tags, _OwnerUserId
    QUALIFY row_number() OVER (PARTITION BY _Tags ORDER BY count(*) DESC, _OwnerUserId) <= 50
)
SELECT _Tags, u._Id, u._DisplayName, l.* EXCLUDE (_Tags, _OwnerUserId),
       _UpVotes / nullif(_DownVotes, 0) AS UpVotesToDownVotes
FROM leaders l
JOIN forum_users u ON u._Id = l._OwnerUserId
