-- Each comment once, with its scores.
-- uses: text_scores
SELECT DISTINCT c._PostId, c._UserId, c._CreationDate, s.* EXCLUDE (origin)
FROM forum_comments c
JOIN text_scores s ON s.origin = 'comment' AND s._Id = c._Id
