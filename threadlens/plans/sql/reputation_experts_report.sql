-- The sentiment of each top user's posts.
-- uses: top_users, post_sentiment_scores
SELECT u._Id AS UserId, u._DisplayName,
       avg(positive) AS average_positive, avg(negative) AS average_negative,
       avg(neutral) AS average_neutral, avg(compound) AS average_compound,
       count(*) FILTER (compound > 0.05) AS total_positive,
       count(*) FILTER (compound < -0.05) AS total_negative,
       _UpVotes / nullif(_DownVotes, 0) AS UpVotesToDownVotes,
       count(*) AS post_count
FROM top_users u
JOIN forum_posts p ON p._OwnerUserId = u._Id
JOIN post_sentiment_scores s ON s._Id = p._Id
GROUP BY ALL
