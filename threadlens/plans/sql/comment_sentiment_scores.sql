-- Every comment row with its scores.
-- uses: text_scores
SELECT c._Id, c._PostId, c._Text, s.* EXCLUDE (origin, _Id)
FROM forum_comments c
JOIN text_scores s ON s.origin = 'comment' AND s._Id = c._Id
